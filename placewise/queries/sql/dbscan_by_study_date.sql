-- uses: density_counts
SELECT study_date AS date, coalesce(COLUMNS('^n_|largest_core'), 0)
FROM study_dates LEFT JOIN density_counts ON cohort = study_date::VARCHAR
