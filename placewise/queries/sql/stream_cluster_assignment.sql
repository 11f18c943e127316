-- uses: complete_places, feature_values, given_clusters, typed_revisions
WITH cells AS (
    SELECT * FROM feature_values SEMI JOIN complete_places USING (location) WHERE position <= 6
), scaling AS (
    SELECT feature, if(min(value) = max(value), NULL, stddev_pop(value)) AS deviation FROM cells GROUP BY feature
), centres AS (
    SELECT cluster, feature, avg(value) AS centre FROM cells JOIN given_clusters USING (location)
    WHERE cluster >= 0 GROUP BY ALL
), reports AS (
    SELECT DISTINCT * EXCLUDE (iso_code, continent, date, received_at) FROM typed_revisions
), distances AS (
    SELECT revision_id, cluster, sqrt(sum(coalesce((value - centre) / deviation, 0) ** 2)) AS distance
    FROM (UNPIVOT reports ON COLUMNS(* EXCLUDE (revision_id, location)) INTO NAME feature VALUE value)
    JOIN centres USING (feature) JOIN scaling USING (feature)
    GROUP BY revision_id, cluster HAVING count(*) = 6
)
SELECT revision_id, location, cluster, distance
FROM reports LEFT JOIN distances USING (revision_id)
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY distance, cluster) = 1
