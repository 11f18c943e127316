-- uses: vectors, feature_names
WITH cores AS (
    SELECT p.location, p.vector FROM vectors p JOIN vectors q ON list_distance(p.vector, q.vector) <= 0.5
    GROUP BY ALL HAVING count(*) >= 3
), nearest AS (
    SELECT p.location, p.vector, c.location AS nearest_core, list_distance(p.vector, c.vector) AS distance,
           list_position([abs(z) FOR z IN p.vector], list_max([abs(z) FOR z IN p.vector])) AS position
    FROM vectors p LEFT JOIN cores c ON true
    QUALIFY row_number() OVER (PARTITION BY p.location ORDER BY distance, nearest_core) = 1
)
SELECT location, nearest_core, distance, feature AS extreme_feature, vector[position] AS extreme_z
FROM nearest JOIN feature_names USING (position)
WHERE distance IS NULL OR distance > 0.5
