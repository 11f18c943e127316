-- uses: nodes
-- In order of value, a new island starts wherever a node does not link to the one before it.
WITH gaps AS (
    SELECT *, round_even((hdi - lag(hdi) OVER (ORDER BY hdi)) * 100, 0) >= 5 AS starts_island FROM nodes
), islands AS (
    SELECT location, count(*) FILTER (starts_island) OVER (ORDER BY hdi) AS island FROM gaps
)
SELECT location, min(location) OVER w AS component, count(*) OVER w AS component_size
FROM islands
WINDOW w AS (PARTITION BY island)
