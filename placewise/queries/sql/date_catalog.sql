-- uses: typed_panel
SELECT date, count(*) AS n_rows, sum(new_cases) AS new_cases_sum, coalesce(sum(new_cases) <> 0, false) AS is_active
FROM typed_panel
WHERE date IS NOT NULL
GROUP BY date
