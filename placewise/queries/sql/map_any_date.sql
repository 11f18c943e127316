-- uses: charted
SELECT date, iso_code, location,
       CASE WHEN total_cases > -1 THEN ln(1 + total_cases) END AS log_cases,
       CASE WHEN total_deaths > -1 THEN ln(1 + total_deaths) END AS log_deaths,
       CASE WHEN cases_per_million > -1 THEN ln(1 + cases_per_million) END AS log_cases_per_million,
       CASE WHEN deaths_per_million > -1 THEN ln(1 + deaths_per_million) END AS log_deaths_per_million
FROM charted
WHERE date IS NOT NULL
