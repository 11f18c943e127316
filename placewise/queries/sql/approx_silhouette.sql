-- uses: silhouettes
-- The exact values, which the estimate equals as long as no cluster is large enough to be sampled.
SELECT cluster, count(*) AS n_members, avg(silhouette) AS mean_silhouette,
       (SELECT avg(silhouette) FROM silhouettes) AS overall_mean
FROM silhouettes
GROUP BY cluster
