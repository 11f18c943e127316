-- The select list that types a table of the thirty text columns.
iso_code, continent, location,
CASE WHEN regexp_full_match(date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(date) >= '0001'
     THEN try_cast(trim(date) AS DATE) END AS date,
list_filter(
    [try_cast(regexp_extract(
        COLUMNS(lambda c: c NOT IN (
            'iso_code', 'continent', 'location', 'date', 'file_name', 'revision_id', 'received_at')),
        '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)],
    lambda x: isfinite(x))[1]
