-- uses: charted
WITH asked AS (
    SELECT iso_code, coalesce(per_million, false) AS per_million, count(DISTINCT request_id) AS n_requests
    FROM view_requests WHERE view_name = 'series' GROUP BY 1, 2
)
SELECT iso_code, per_million, n_requests, date,
       if(per_million, cases_per_million, total_cases) AS cases,
       if(per_million, deaths_per_million, total_deaths) AS deaths
FROM asked JOIN charted USING (iso_code)
