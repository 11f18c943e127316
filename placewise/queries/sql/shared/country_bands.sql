-- uses: descriptions
SELECT measure_name, per_million, date, n, mean, coalesce(std, 0) AS std, p25, p40, median, p75, p90,
       greatest(mean - coalesce(std, 0), 0) AS band_lower, mean + coalesce(std, 0) AS band_upper
FROM descriptions
WHERE NOT rollups
