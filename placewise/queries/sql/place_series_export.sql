-- uses: directory, charted
SELECT iso_code, d.location AS display_name, date, total_cases, total_deaths, cases_per_million, deaths_per_million
FROM charted JOIN directory d USING (iso_code)
