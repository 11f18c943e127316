-- uses: density_input
-- DBSCAN by its definition, for each `cohort`.
WITH RECURSIVE near AS MATERIALIZED (
    SELECT p.cohort, p.min_samples, p.id, q.id AS other
    FROM density_input p JOIN density_input q ON p.cohort = q.cohort AND list_distance(p.vector, q.vector) <= p.eps
), cores AS MATERIALIZED (
    SELECT id FROM near GROUP BY id, min_samples HAVING count(*) >= min_samples
), spreading(id, label) USING KEY (id) AS (
    SELECT id, id FROM cores
    UNION ALL
    SELECT known.id, min(s.label)
    FROM spreading s JOIN near ON near.id = s.id JOIN recurring.spreading known ON known.id = near.other
    WHERE s.label < known.label
    GROUP BY known.id
), roles AS (
    SELECT cohort, label, count(label) OVER (PARTITION BY label) AS cluster_cores,
           id IN (SELECT id FROM near WHERE other IN (FROM cores)) AS is_reached
    FROM density_input LEFT JOIN spreading USING (id)
)
SELECT cohort, count(is_reached) AS n_points, count(label) AS n_core,
       count(*) FILTER (is_reached AND label IS NULL) AS n_border, count(*) FILTER (NOT is_reached) AS n_noise,
       count(DISTINCT label) AS n_clusters, coalesce(max(cluster_cores), 0) AS largest_core
FROM roles
GROUP BY cohort
