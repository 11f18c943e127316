-- uses: country_cases
WITH asked AS (
    SELECT DISTINCT quantile_level, coalesce(per_million, false) AS per_million
    FROM view_requests WHERE view_name = 'bands' AND quantile_level BETWEEN 0 AND 1
), positions AS (
    SELECT *, quantile_level * (len(sorted) - 1) AS spot,
           sorted[floor(spot)::INT + 1] AS lower, sorted[ceil(spot)::INT + 1] AS upper
    FROM asked
    JOIN (SELECT per_million, date, list(value ORDER BY value) AS sorted FROM country_cases GROUP BY ALL)
    USING (per_million)
)
SELECT quantile_level, per_million, date, lower + (upper - lower) * (spot - floor(spot)) AS quantile_value
FROM positions
