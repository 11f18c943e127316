-- uses: contrasts
SELECT cluster, feature, cluster_mean, global_mean, ratio, direction, strength_rank,
       coalesce(strength_rank <= 3, false) AS is_top
FROM contrasts
WHERE width = 6
