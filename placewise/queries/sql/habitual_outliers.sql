-- uses: fenced_values
SELECT location, count(*) AS n_values, count(*) FILTER (is_below) AS n_below, count(*) FILTER (is_above) AS n_above,
       min(date) FILTER (is_below OR is_above) AS first_date, max(date) FILTER (is_below OR is_above) AS last_date
FROM fenced_values
WHERE NOT rollups AND measure_name = 'total_cases' AND per_million AND location IS NOT NULL
GROUP BY location
HAVING n_below + n_above > 0
