-- uses: grouped_points
SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY location))::INT AS member_rank, location,
       count(*) OVER (PARTITION BY cluster) AS n_members
FROM grouped_points
QUALIFY member_rank <= 5
