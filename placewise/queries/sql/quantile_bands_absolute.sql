-- uses: country_bands
SELECT * EXCLUDE (measure_name, per_million, p40)
FROM country_bands
WHERE measure_name = 'total_cases' AND NOT per_million
