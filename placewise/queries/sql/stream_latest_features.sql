-- uses: latest, complete_places
SELECT location,
       total_cases_per_million, total_deaths_per_million, gdp_per_capita, human_development_index,
       aged_65_older, population_density,
       date AS last_date, location IN (SELECT location FROM complete_places) AS is_complete
FROM latest
