-- uses: typed_panel
SELECT location,
       first(human_development_index ORDER BY iso_code NULLS LAST, date NULLS LAST, human_development_index) AS hdi
FROM typed_panel
WHERE location IS NOT NULL AND continent IS NOT NULL AND human_development_index IS NOT NULL
GROUP BY location
