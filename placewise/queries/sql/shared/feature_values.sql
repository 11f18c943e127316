-- uses: latest, feature_names
SELECT location, feature, position, value
FROM (UNPIVOT latest ON COLUMNS(* EXCLUDE (location, iso_code, continent, date)) INTO NAME feature VALUE value)
JOIN feature_names USING (feature)
