-- uses: five_date_descriptions
SELECT * EXCLUDE (rollups) FROM five_date_descriptions WHERE rollups
