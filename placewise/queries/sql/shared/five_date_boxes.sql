-- uses: five_dates, fenced_values
SELECT rollups, measure_name, anchor_date, per_million, offset_days, date, n, mean, std, p25, median, p75,
       min(value) FILTER (NOT is_below) AS whisker_low, max(value) FILTER (NOT is_above) AS whisker_high,
       count(*) FILTER (is_below) AS n_below, count(*) FILTER (is_above) AS n_above
FROM five_dates JOIN fenced_values USING (date)
GROUP BY ALL
