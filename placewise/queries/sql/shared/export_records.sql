-- uses: export_lines
SELECT r.*, h.cells AS header
FROM export_lines r JOIN export_lines h ON h.file_name = r.file_name AND h.line_number = 1
WHERE r.line_number > 1
