-- uses: latest
WITH places AS (
    SELECT location,
           total_cases_per_million, total_deaths_per_million, gdp_per_capita, human_development_index,
           aged_65_older, population_density
    FROM latest
), filled AS (
    SELECT location, coalesce(COLUMNS(* EXCLUDE (location)), median(COLUMNS(* EXCLUDE (location))) OVER ()) FROM places
), scores AS (
    SELECT location,
       CASE WHEN min(COLUMNS(* EXCLUDE (location))) OVER w
               = max(COLUMNS(* EXCLUDE (location))) OVER w THEN 0
            ELSE (COLUMNS(* EXCLUDE (location))
                  - avg(COLUMNS(* EXCLUDE (location))) OVER w)
                 / stddev_pop(COLUMNS(* EXCLUDE (location))) OVER w END AS "z_\0"
    FROM filled WINDOW w AS ()
), counts AS (
    SELECT location, (after.n - before.n)::INT AS n_filled
    FROM (SELECT location, list_count([*COLUMNS(* EXCLUDE (location))]) AS n FROM places) before
    JOIN (SELECT location, list_count([*COLUMNS(* EXCLUDE (location))]) AS n FROM filled) after USING (location)
)
SELECT * FROM filled JOIN counts USING (location) JOIN scores USING (location)
