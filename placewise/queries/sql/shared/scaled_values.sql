-- uses: positive_values
SELECT *, false AS per_million FROM positive_values
UNION ALL
SELECT * REPLACE (value / population * 1e6 AS value), true FROM positive_values WHERE population <> 0
