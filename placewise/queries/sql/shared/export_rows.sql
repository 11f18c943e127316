-- uses: export_records
WITH cleaned AS (
    SELECT file_name, header,
           [CASE WHEN NOT regexp_full_match(
                     c, '|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)')
                 THEN c END FOR c IN cells] AS cells
    FROM export_records
    WHERE NOT is_broken AND len(cells) <= len(header)
), texts AS (
    SELECT file_name,
           cells[list_position(header, 'iso_code')] AS iso_code,
           cells[list_position(header, 'continent')] AS continent,
           cells[list_position(header, 'location')] AS location,
           cells[list_position(header, 'date')] AS date,
           cells[list_position(header, 'population')] AS population,
           cells[list_position(header, 'total_cases')] AS total_cases,
           cells[list_position(header, 'new_cases')] AS new_cases,
           cells[list_position(header, 'total_deaths')] AS total_deaths,
           cells[list_position(header, 'new_deaths')] AS new_deaths,
           cells[list_position(header, 'reproduction_rate')] AS reproduction_rate,
           cells[list_position(header, 'icu_patients')] AS icu_patients,
           cells[list_position(header, 'hosp_patients')] AS hosp_patients,
           cells[list_position(header, 'total_tests')] AS total_tests,
           cells[list_position(header, 'new_tests')] AS new_tests,
           cells[list_position(header, 'positive_rate')] AS positive_rate,
           cells[list_position(header, 'tests_per_case')] AS tests_per_case,
           cells[list_position(header, 'total_vaccinations')] AS total_vaccinations,
           cells[list_position(header, 'people_vaccinated')] AS people_vaccinated,
           cells[list_position(header, 'people_fully_vaccinated')] AS people_fully_vaccinated,
           cells[list_position(header, 'new_vaccinations')] AS new_vaccinations,
           cells[list_position(header, 'vaccinations_per_hundred')] AS vaccinations_per_hundred,
           cells[list_position(header, 'total_cases_per_million')] AS total_cases_per_million,
           cells[list_position(header, 'total_deaths_per_million')] AS total_deaths_per_million,
           cells[list_position(header, 'gdp_per_capita')] AS gdp_per_capita,
           cells[list_position(header, 'human_development_index')] AS human_development_index,
           cells[list_position(header, 'aged_65_older')] AS aged_65_older,
           cells[list_position(header, 'population_density')] AS population_density,
           cells[list_position(header, 'people_fully_vaccinated_per_hundred')] AS people_fully_vaccinated_per_hundred,
           cells[list_position(header, 'new_cases_per_million')] AS new_cases_per_million,
           cells[list_position(header, 'new_deaths_per_million')] AS new_deaths_per_million
    FROM cleaned
)
SELECT file_name,
$typed_columns
FROM texts
