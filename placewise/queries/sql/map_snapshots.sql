-- uses: charted
WITH scaled AS (
    SELECT *, if(per_million, cases_per_million, total_cases) AS cases,
           if(per_million, deaths_per_million, total_deaths) AS deaths
    FROM charted, (VALUES (false), (true)) scales(per_million)
    WHERE date IN (FROM study_dates)
)
SELECT date, per_million, iso_code, location,
       CASE WHEN cases > -1 THEN ln(1 + cases) END AS log_cases,
       CASE WHEN deaths > -1 THEN ln(1 + deaths) END AS log_deaths
FROM scaled
