-- uses: directory, charted
SELECT code_position::INT AS code_position, iso_code, date, cases_per_million, deaths_per_million
FROM charted JOIN directory USING (iso_code)
WHERE code_position IN (0, 10)
