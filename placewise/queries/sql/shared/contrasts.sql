-- uses: feature_values, given_clusters
-- For the six default features and for all nine, as `width` says.
WITH kept AS (
    SELECT * FROM feature_values JOIN given_clusters USING (location)
    JOIN (VALUES (6), (9)) widths(width) ON position <= width
    QUALIFY count(*) OVER (PARTITION BY width, location) = width
), means AS (
    SELECT width, cluster, feature, position, count(*) AS n_members, avg(value) AS cluster_mean,
           sum(sum(value)) OVER w / sum(count(*)) OVER w AS global_mean
    FROM kept GROUP BY width, cluster, feature, position WINDOW w AS (PARTITION BY width, feature)
), directed AS (
    SELECT *, CASE WHEN global_mean > 0 THEN cluster_mean / global_mean END AS ratio,
           CASE WHEN ratio > 1.3 THEN 'high' WHEN ratio < 0.7 THEN 'low' END AS direction
    FROM means
)
SELECT *, CASE WHEN direction IS NOT NULL THEN row_number() OVER (
              PARTITION BY width, cluster, direction ORDER BY abs(ratio - 1) DESC, position) END::INT AS strength_rank
FROM directed
