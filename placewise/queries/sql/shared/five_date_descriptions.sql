-- uses: five_dates, measure_names, descriptions
SELECT rollups, measure_name, anchor_date, per_million, offset_days, date,
       coalesce(n, 0) AS n, mean, std, min_value, p25, median, p75, max_value, mean_abs_dev
FROM (SELECT * FROM five_dates, measure_names,
                    (VALUES (false), (true)) scales(per_million), (VALUES (false), (true)) scopes(rollups))
LEFT JOIN descriptions USING (rollups, measure_name, per_million, date)
