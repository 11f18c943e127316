-- uses: measure_names, positive_values, descriptions
WITH scaled AS (
    SELECT date, measure_name, if(is_rate, value, value / coalesce(nullif(population, 0), 1) * 1e6) AS v
    FROM positive_values
), ranged AS (
    SELECT *, min(v) OVER w AS lo, max(v) OVER w AS hi FROM scaled WINDOW w AS (PARTITION BY date, measure_name)
), binned AS (
    SELECT date, measure_name, lo, hi,
           histogram(if(lo = hi, 1, least(50, floor(50 * (v - lo) / (hi - lo)) + 1))::BIGINT) AS counts
    FROM ranged
    GROUP BY ALL
)
SELECT DISTINCT request_id,
       CASE WHEN anchor_date IS NULL OR (r.measure_name IN (FROM measure_names)) IS NOT TRUE THEN 'invalid'
            WHEN d.n IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(d.n, 0) AS n, mean, median, min_value, max_value, std, mean_abs_dev, lo, hi,
       [coalesce(counts[bin], 0)::BIGINT FOR bin IN range(1, if(d.n IS NULL, 1, 51))] AS bin_counts
FROM view_requests r
LEFT JOIN descriptions d ON rollups AND NOT d.per_million AND d.measure_name = r.measure_name AND d.date = anchor_date
LEFT JOIN binned b ON b.measure_name = r.measure_name AND b.date = anchor_date
WHERE view_name = 'distribution'
