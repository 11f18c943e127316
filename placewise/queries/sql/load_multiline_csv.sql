WITH files AS (
    SELECT file_name,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                              '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\r\n]*)*(?:\r\n|\r|\n)?') AS records
    FROM panel_files
), pieces AS (
    SELECT file_name, unnest(records) AS piece, generate_subscripts(records, 1) AS place FROM files
), records AS (
    SELECT file_name,
           1 + coalesce(sum(len(regexp_extract_all(piece, '\r\n|\r|\n'))) OVER earlier, 0)::BIGINT AS first_line,
           regexp_full_match(piece, '(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*') AS is_open,
           if(is_open, piece || '"', regexp_replace(piece, '(?:\r\n|\r|\n)\z', '')) AS text
    FROM pieces
    WINDOW earlier AS (PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), split AS (
    SELECT file_name, first_line, is_open,
           [replace(regexp_extract(c, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(c, '^"(?:[^"]|"")*"', '')[:-2]
            FOR c IN regexp_extract_all(text || ',', '(?:"(?:[^"]|"")*")?[^,]*,')] AS cells
    FROM records
    WHERE text <> ''
)
SELECT file_name, first_line,
       CASE WHEN is_open THEN 'unclosed'
            WHEN row_number() OVER in_file = 1 THEN 'header'
            WHEN len(cells) > first(len(cells)) OVER in_file THEN 'overlong'
            WHEN len(cells) < first(len(cells)) OVER in_file THEN 'short'
            ELSE 'ok' END AS status,
       cells
FROM split
WINDOW in_file AS (PARTITION BY file_name ORDER BY first_line)
