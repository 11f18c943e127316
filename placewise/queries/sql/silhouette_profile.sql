-- uses: silhouettes
SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY silhouette, location) - 1 AS sort_position,
       avg(silhouette) OVER () AS overall_mean
FROM silhouettes
