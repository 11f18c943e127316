-- uses: grouped_points
WITH members AS (
    SELECT location, cluster, [*COLUMNS('^z_')] AS vector FROM grouped_points
), distances AS (
    SELECT p.location, p.cluster, q.cluster AS other, avg(list_distance(p.vector, q.vector)) AS distance
    FROM members p JOIN members q ON p.location <> q.location GROUP BY ALL
), sides AS (
    SELECT location, cluster, min(distance) FILTER (other = cluster) AS a, min(distance) FILTER (other <> cluster) AS b
    FROM distances GROUP BY ALL
)
SELECT location, cluster, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette FROM sides WHERE b IS NOT NULL
