-- uses: typed_panel
SELECT location,
       max(CASE WHEN COLUMNS(* EXCLUDE (location)) IS NOT NULL
                THEN {'day': coalesce(date, DATE 'infinity'), 'value': COLUMNS(* EXCLUDE (location))} END)['value']
FROM typed_panel
WHERE location IS NOT NULL
GROUP BY location
