-- uses: latest
SELECT *
FROM (SELECT location, iso_code, continent,
             total_cases_per_million, total_deaths_per_million, gdp_per_capita, human_development_index,
             aged_65_older, population_density
      FROM latest)
WHERE COLUMNS(* EXCLUDE (iso_code, continent)) IS NOT NULL
