-- uses: grouped_points, contrasts, centroids, cluster_wordings
SELECT cluster, w.n_members, label,
       (SELECT min(location, 5) FROM grouped_points p WHERE p.cluster = w.cluster) AS members,
       coalesce(list(feature ORDER BY strength_rank) FILTER (direction = 'high'), [])[:3] AS high_features,
       coalesce(list(feature ORDER BY strength_rank) FILTER (direction = 'low'), [])[:3] AS low_features,
       list(mean_z ORDER BY position) AS centroid,
       list(struct_pack(feature, cluster_mean, global_mean, ratio) ORDER BY position)[:4] AS key_stats
FROM cluster_wordings w JOIN contrasts USING (width, cluster) JOIN centroids USING (cluster, feature)
WHERE width = 6
GROUP BY cluster, w.n_members, label
