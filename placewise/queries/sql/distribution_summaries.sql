-- uses: five_date_descriptions
SELECT date, measure_name, n, mean, median, min_value, max_value, std, mean_abs_dev
FROM five_date_descriptions
WHERE rollups AND NOT per_million AND offset_days = 0
