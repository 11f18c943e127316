-- uses: country_bands
SELECT * EXCLUDE (per_million, p40)
FROM country_bands
WHERE per_million = (measure_name NOT IN ('reproduction_rate', 'positive_rate', 'tests_per_case'))
