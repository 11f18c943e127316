-- uses: country_bands
SELECT * EXCLUDE (measure_name, per_million)
FROM country_bands
WHERE measure_name = 'total_cases' AND per_million
