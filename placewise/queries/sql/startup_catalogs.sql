-- uses: export_rows
WITH nodes AS (
    SELECT location,
           first(human_development_index ORDER BY iso_code NULLS LAST, date NULLS LAST, human_development_index) AS hdi
    FROM export_rows
    WHERE location IS NOT NULL AND continent IS NOT NULL AND human_development_index IS NOT NULL
    GROUP BY location
)
SELECT count(*) AS n_rows, count(DISTINCT iso_code) AS n_codes, min(iso_code) AS first_code,
       first(location ORDER BY iso_code, date DESC NULLS FIRST, location DESC NULLS LAST)
           FILTER (iso_code IS NOT NULL) AS first_name,
       count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date,
       (SELECT count(*) FROM nodes) AS n_nodes,
       (SELECT count(*) FROM nodes a, nodes b
        WHERE a.location < b.location AND round_even(abs(a.hdi - b.hdi) * 100, 0) < 5) AS n_edges
FROM export_rows
