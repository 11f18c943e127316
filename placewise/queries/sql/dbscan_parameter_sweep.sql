-- uses: density_settings, density_counts
SELECT eps, min_samples, coalesce(COLUMNS('n_core|n_border|n_noise|n_clusters|largest_core'), 0)
FROM density_settings LEFT JOIN density_counts USING (cohort)
