-- uses: measure_names, descriptions
SELECT DISTINCT request_id,
       CASE WHEN anchor_date IS NULL OR (r.measure_name IN (FROM measure_names)) IS NOT TRUE THEN 'invalid'
            WHEN d.n IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(d.n, 0) AS n, mean, median, min_value, max_value, std, mean_abs_dev
FROM view_requests r
LEFT JOIN descriptions d ON rollups AND NOT d.per_million AND d.measure_name = r.measure_name AND date = anchor_date
WHERE view_name = 'distribution'
