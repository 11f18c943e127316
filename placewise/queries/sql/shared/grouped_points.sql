-- uses: complete_places, given_clusters
SELECT *,
       CASE WHEN min(COLUMNS(* EXCLUDE (location, iso_code, continent, cluster))) OVER w
               = max(COLUMNS(* EXCLUDE (location, iso_code, continent, cluster))) OVER w THEN 0
            ELSE (COLUMNS(* EXCLUDE (location, iso_code, continent, cluster))
                  - avg(COLUMNS(* EXCLUDE (location, iso_code, continent, cluster))) OVER w)
                 / stddev_pop(COLUMNS(* EXCLUDE (location, iso_code, continent, cluster))) OVER w END AS "z_\0"
FROM (SELECT * FROM complete_places JOIN given_clusters USING (location))
WINDOW w AS ()
