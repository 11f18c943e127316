-- uses: five_date_boxes
SELECT * EXCLUDE (rollups)
FROM five_date_boxes
WHERE NOT rollups AND measure_name IN ('total_cases', 'new_cases')
