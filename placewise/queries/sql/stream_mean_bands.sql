-- uses: country_bands
SELECT date, n, mean, std, band_lower, band_upper
FROM country_bands
WHERE measure_name = 'total_cases' AND per_million
