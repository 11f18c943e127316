-- uses: typed_panel
SELECT date,
       regr_count(human_development_index, total_cases_per_million)::BIGINT AS n_cases,
       CASE WHEN count(DISTINCT human_development_index) FILTER (total_cases_per_million IS NOT NULL) > 1
             AND count(DISTINCT total_cases_per_million) FILTER (human_development_index IS NOT NULL) > 1
            THEN corr(human_development_index, total_cases_per_million) END AS r_cases,
       regr_count(human_development_index, total_deaths_per_million)::BIGINT AS n_deaths,
       CASE WHEN count(DISTINCT human_development_index) FILTER (total_deaths_per_million IS NOT NULL) > 1
             AND count(DISTINCT total_deaths_per_million) FILTER (human_development_index IS NOT NULL) > 1
            THEN corr(human_development_index, total_deaths_per_million) END AS r_deaths
FROM typed_panel
WHERE date IS NOT NULL AND continent IS NOT NULL
GROUP BY date
