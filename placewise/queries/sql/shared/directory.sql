-- uses: typed_panel
SELECT iso_code, first(location ORDER BY date DESC NULLS FIRST, location DESC NULLS LAST) AS location,
       row_number() OVER (ORDER BY iso_code) - 1 AS code_position
FROM typed_panel
WHERE iso_code IS NOT NULL
GROUP BY iso_code
