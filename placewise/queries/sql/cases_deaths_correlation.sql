-- uses: typed_panel
SELECT iso_code,
       regr_count(total_cases, total_deaths)::BIGINT AS n_total_pairs,
       CASE WHEN count(DISTINCT total_cases) FILTER (total_deaths IS NOT NULL) > 1
             AND count(DISTINCT total_deaths) FILTER (total_cases IS NOT NULL) > 1
            THEN corr(total_cases, total_deaths) END AS r_total,
       regr_count(new_cases, new_deaths)::BIGINT AS n_new_pairs,
       CASE WHEN count(DISTINCT new_cases) FILTER (new_deaths IS NOT NULL) > 1
             AND count(DISTINCT new_deaths) FILTER (new_cases IS NOT NULL) > 1
            THEN corr(new_cases, new_deaths) END AS r_new
FROM typed_panel
WHERE iso_code IS NOT NULL
GROUP BY iso_code
