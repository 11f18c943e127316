-- uses: nodes, score_matrix, latest
WITH peers AS (
    SELECT a AS location, count(*) AS n_peers, sum(score * total_cases_per_million) / sum(score) AS peer_rate
    FROM score_matrix JOIN latest ON latest.location = b
    WHERE a <> b AND score > 0 AND total_cases_per_million IS NOT NULL
    GROUP BY a
)
SELECT location, total_cases_per_million AS own_rate, coalesce(n_peers, 0) AS n_peers, peer_rate,
       own_rate / nullif(peer_rate, 0) AS ratio
FROM nodes JOIN latest USING (location) LEFT JOIN peers USING (location)
