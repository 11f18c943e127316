-- uses: complete_places
SELECT *,
       CASE WHEN min(COLUMNS(* EXCLUDE (location, iso_code, continent))) OVER w
               = max(COLUMNS(* EXCLUDE (location, iso_code, continent))) OVER w THEN 0
            ELSE (COLUMNS(* EXCLUDE (location, iso_code, continent))
                  - avg(COLUMNS(* EXCLUDE (location, iso_code, continent))) OVER w)
                 / stddev_pop(COLUMNS(* EXCLUDE (location, iso_code, continent))) OVER w END AS "z_\0"
FROM complete_places
WINDOW w AS ()
