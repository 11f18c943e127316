-- uses: country_cases, given_clusters
SELECT coalesce(cluster, -1) AS cluster, date,
       count(*) AS n, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std,
       quantile_cont(value, 0.25) AS p25, median(value) AS median,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90,
       greatest(mean - std, 0) AS band_lower, mean + std AS band_upper
FROM country_cases LEFT JOIN given_clusters USING (location)
WHERE per_million
GROUP BY 1, 2
