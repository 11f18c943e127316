-- uses: scaled_values
WITH scoped AS (
    SELECT *, avg(value) OVER (PARTITION BY rollups, measure_name, per_million, date) AS centre
    FROM scaled_values, (VALUES (false), (true)) scopes(rollups)
    WHERE rollups OR continent IS NOT NULL
)
SELECT rollups, measure_name, per_million, date,
       count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.4) AS p40, median(value) AS median,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90, max(value) AS max_value,
       avg(abs(value - centre)) AS mean_abs_dev
FROM scoped
GROUP BY ALL
