-- uses: grouped_points
SELECT cluster, name[3:] AS feature, count(*) AS n_members, avg(value) AS mean_z
FROM (UNPIVOT grouped_points ON COLUMNS('^z_'))
GROUP BY ALL
