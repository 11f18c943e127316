WITH measured AS (
    SELECT 'lineitem' AS source, 'l_extendedprice' AS measure_name, l_suppkey AS entity, l_shipdate::DATE AS date,
           l_returnflag AS grouping, l_extendedprice AS raw, l_extendedprice / l_quantity * 1e6 AS value
    FROM lineitem
    WHERE isfinite(l_quantity) AND l_quantity <> 0
    UNION ALL
    SELECT 'lineitem', 'l_discount', l_suppkey, l_shipdate::DATE, l_returnflag, l_discount, l_discount FROM lineitem
    UNION ALL
    SELECT 'events', 'value', user_id, ts::DATE, event_type, value, value FROM events
)
SELECT source, measure_name, date, count(DISTINCT entity) AS n_entities, count(*) AS n,
       avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90,
       greatest(mean - std, 0) AS band_lower, mean + std AS band_upper
FROM measured
WHERE isfinite(raw) AND raw > 0 AND date IS NOT NULL AND measured.grouping IS NOT NULL
GROUP BY source, measure_name, date
