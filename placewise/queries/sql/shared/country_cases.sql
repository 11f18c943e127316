-- uses: scaled_values
SELECT * FROM scaled_values WHERE measure_name = 'total_cases' AND continent IS NOT NULL
