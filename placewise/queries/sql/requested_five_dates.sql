-- uses: measure_names, descriptions
WITH slots AS (
    SELECT DISTINCT request_id, slot, measure_name, coalesce(per_million, false) AS per_million, true AS rollups,
           anchor_date - DATE '0001-01-01' + 7 * slot * coalesce(week_step, 1)::BIGINT AS day,
           CASE WHEN day BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'
                THEN DATE '0001-01-01' + day::INT END AS date
    FROM view_requests, (VALUES (-2), (-1), (0), (1), (2)) slots(slot)
    WHERE view_name = 'box' AND anchor_date IS NOT NULL AND measure_name IN (FROM measure_names)
)
SELECT request_id, slot, date, coalesce(n, 0) AS n, mean, std, min_value, p25, median, p75, max_value, mean_abs_dev
FROM slots LEFT JOIN descriptions USING (rollups, measure_name, per_million, date)
