WITH cells AS (
    SELECT column_name, cell,
           coalesce(CASE WHEN column_name = 'date'
                THEN regexp_full_match(cell, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                     AND try_cast(cell AS DATE) >= DATE '0001-01-01'
                ELSE regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(cell AS DOUBLE)) END, false) AS is_valid
    FROM panel UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (iso_code, continent, location))))
)
SELECT column_name, count(is_valid) - count(cell) AS n_null, count(*) FILTER (is_valid) AS n_valid,
       count(cell) FILTER (NOT is_valid) AS n_invalid, min(cell) FILTER (NOT is_valid) AS first_invalid,
       n_invalid = 0 AS passes
FROM (DESCRIBE SELECT * EXCLUDE (iso_code, continent, location) FROM panel) LEFT JOIN cells USING (column_name)
GROUP BY column_name
