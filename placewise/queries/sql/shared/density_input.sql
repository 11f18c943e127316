-- uses: vectors, dated_points, density_settings
-- The latest points under each setting of the sweep, and each study date's points under the defaults.
SELECT row_number() OVER (ORDER BY cohort, vector) AS id, *
FROM (SELECT cohort, eps, min_samples, vector FROM vectors, density_settings
      UNION ALL
      SELECT date::VARCHAR, 0.5, 3, [*COLUMNS('^z_')] FROM dated_points)
