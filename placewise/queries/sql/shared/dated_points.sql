-- uses: typed_panel
SELECT *,
       CASE WHEN min(COLUMNS(* EXCLUDE (date, location, iso_code, continent))) OVER w
               = max(COLUMNS(* EXCLUDE (date, location, iso_code, continent))) OVER w THEN 0
            ELSE (COLUMNS(* EXCLUDE (date, location, iso_code, continent))
                  - avg(COLUMNS(* EXCLUDE (date, location, iso_code, continent))) OVER w)
                 / stddev_pop(COLUMNS(* EXCLUDE (date, location, iso_code, continent))) OVER w END AS "z_\0"
FROM (SELECT date, location, iso_code, continent,
             total_cases_per_million, total_deaths_per_million, gdp_per_capita, human_development_index,
             aged_65_older, population_density
      FROM typed_panel
      WHERE date IN (FROM study_dates))
WHERE COLUMNS(* EXCLUDE (location, iso_code, continent)) IS NOT NULL
WINDOW w AS (PARTITION BY date)
