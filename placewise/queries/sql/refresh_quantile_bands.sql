-- uses: merged_panel, typed_revisions
SELECT date, count(*) AS n, avg(total_cases) AS mean, coalesce(stddev_samp(total_cases), 0) AS std,
       quantile_cont(total_cases, 0.25) AS p25, median(total_cases) AS median,
       quantile_cont(total_cases, 0.75) AS p75, quantile_cont(total_cases, 0.9) AS p90,
       greatest(mean - std, 0) AS band_lower, mean + std AS band_upper,
       date IN (SELECT date FROM typed_revisions
                WHERE iso_code IS NOT NULL AND date IS NOT NULL AND received_at >= '2024-01-01') AS refreshed
FROM merged_panel
WHERE date IS NOT NULL AND continent IS NOT NULL AND total_cases > 0
GROUP BY date
