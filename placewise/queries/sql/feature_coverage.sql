-- uses: latest, feature_names, feature_values
WITH places AS (
    SELECT location, coalesce(list(feature) FILTER (feature IS NOT NULL), []) AS held
    FROM latest LEFT JOIN feature_values USING (location) GROUP BY location
), requested AS (
    SELECT feature, true AS is_present FROM feature_names UNION ALL SELECT 'hospital_beds', false
)
SELECT feature, is_present,
       if(is_present, count(*) FILTER (list_contains(held, feature)), NULL) AS n_having,
       if(is_present, count(*) FILTER (NOT list_contains(held, feature)), NULL) AS n_lacking,
       if(is_present, count(*) FILTER (NOT list_contains(held, feature) AND len(held) = 8), NULL) AS n_only_gap,
       count(*) FILTER (len(held) = 9) AS n_complete
FROM requested LEFT JOIN places ON true
GROUP BY feature, is_present
