-- uses: scaled_values, descriptions
SELECT *, p25 - 1.5 * (p75 - p25) AS low_fence, p75 + 1.5 * (p75 - p25) AS high_fence,
       value < low_fence - 1e-9 * abs(low_fence) AS is_below, value > high_fence + 1e-9 * abs(high_fence) AS is_above
FROM scaled_values JOIN descriptions USING (measure_name, per_million, date)
WHERE rollups OR continent IS NOT NULL
