-- uses: export_rows
SELECT * FROM export_rows
