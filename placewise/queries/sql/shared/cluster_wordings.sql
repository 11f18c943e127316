-- uses: contrasts
WITH sides AS (
    SELECT width, cluster, n_members,
           coalesce(string_agg(feature) FILTER (direction = 'high'), '') AS high,
           coalesce(string_agg(feature) FILTER (direction = 'low'), '') AS low,
           string_agg(direction || ' ' || feature, ', ' ORDER BY direction, strength_rank)
               FILTER (strength_rank <= 2) AS extremes
    FROM contrasts GROUP BY ALL
), tagged AS (
    SELECT *, concat_ws(', ',
        CASE WHEN regexp_matches(high, 'gdp|human') = regexp_matches(low, 'gdp|human') THEN NULL
             WHEN regexp_matches(high, 'gdp|human') THEN 'developed' ELSE 'developing' END,
        CASE WHEN high LIKE '%deaths%' THEN 'high health impact' WHEN low LIKE '%deaths%' THEN 'low health impact' END,
        CASE WHEN high LIKE '%cases%' THEN 'high spread' END,
        CASE WHEN high LIKE '%aged%' THEN 'ageing' END,
        CASE WHEN high LIKE '%density%' THEN 'dense' END,
        CASE WHEN high LIKE '%vaccinated%' THEN 'well covered' WHEN low LIKE '%vaccinated%' THEN 'poorly covered' END
    ) AS tags
    FROM sides
)
SELECT width, cluster, n_members,
       coalesce(nullif(tags, ''), extremes, 'average') || ' (' || n_members || ' places)' AS label
FROM tagged
