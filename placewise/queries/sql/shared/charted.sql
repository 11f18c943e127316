-- uses: typed_panel
SELECT iso_code, location, date, coalesce(p.total_cases, 0) AS total_cases, coalesce(p.total_deaths, 0) AS total_deaths,
       coalesce(p.total_cases, 0) / coalesce(nullif(population, 0), 1) * 1e6 AS cases_per_million,
       coalesce(p.total_deaths, 0) / coalesce(nullif(population, 0), 1) * 1e6 AS deaths_per_million
FROM typed_panel p
