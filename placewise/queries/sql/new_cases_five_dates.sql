-- uses: five_date_descriptions
SELECT * EXCLUDE (rollups, measure_name)
FROM five_date_descriptions
WHERE NOT rollups AND measure_name = 'new_cases'
