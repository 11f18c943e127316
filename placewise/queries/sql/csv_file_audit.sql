-- uses: export_lines, export_records
WITH expected AS (
    SELECT list(column_name) AS names FROM (DESCRIBE panel)
), headers AS (
    SELECT f.file_name, coalesce(cells, []) AS names
    FROM panel_files f LEFT JOIN export_lines l ON l.file_name = f.file_name AND line_number = 1
)
SELECT file_name, count(line_number) AS n_records, count(*) FILTER (is_broken) AS n_broken,
       count(*) FILTER (NOT is_broken AND len(cells) > len(header)) AS n_overlong,
       count(*) FILTER (NOT is_broken AND len(cells) < len(header)) AS n_short,
       first(list_sort([n FOR n IN e.names IF n NOT IN h.names])) AS absent_columns,
       first(list_sort(list_distinct([n FOR n IN h.names IF n NOT IN e.names]))) AS unknown_columns
FROM headers h CROSS JOIN expected e LEFT JOIN export_records USING (file_name)
GROUP BY file_name
