WITH files AS (
    SELECT file_name,
           list_filter(string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r$'),
                       lambda l: l <> '') AS lines
    FROM panel_files
), lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files
)
SELECT file_name, line_number,
       len(regexp_extract_all(line, '"')) % 2 = 1 AS is_broken,
       [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM lines
