SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS position
FROM (SELECT [
    'total_cases_per_million', 'total_deaths_per_million', 'gdp_per_capita', 'human_development_index',
    'aged_65_older', 'population_density', 'people_fully_vaccinated_per_hundred', 'new_cases_per_million',
    'new_deaths_per_million'
] AS names)
