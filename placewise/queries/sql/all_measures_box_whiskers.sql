-- uses: five_date_boxes
SELECT * EXCLUDE (rollups) FROM five_date_boxes WHERE rollups
