-- uses: typed_panel, measure_names
WITH cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS id, * EXCLUDE (iso_code, continent, location, date) FROM typed_panel)
    ON COLUMNS(* EXCLUDE (id))
), pairs AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name
)
SELECT measure_a, measure_b,
       regr_count(x, y)::BIGINT AS n,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
             AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(x, y) END AS r
FROM measure_names a(measure_a) JOIN measure_names b(measure_b) ON measure_a < measure_b
LEFT JOIN pairs USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
