-- uses: five_dates, typed_panel
SELECT anchor_date, offset_days, date, iso_code, location, total_cases,
       total_cases / nullif(population, 0) * 1e6 AS cases_per_million
FROM five_dates JOIN typed_panel USING (date)
WHERE continent IS NOT NULL AND total_cases > 0
