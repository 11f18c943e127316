WITH typed AS (
    SELECT p AS version,
    $typed_columns
    FROM panel p
)
SELECT iso_code, date, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
       min(total_cases) AS min_total_cases, max(total_cases) AS max_total_cases
FROM typed
WHERE iso_code IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
