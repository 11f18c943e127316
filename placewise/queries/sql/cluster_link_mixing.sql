-- uses: score_matrix, clustered_nodes
WITH pairs AS (
    SELECT p.cluster AS cluster_a, q.cluster AS cluster_b, if(p.cluster < q.cluster OR a < b, score, NULL) AS score
    FROM score_matrix JOIN clustered_nodes p ON p.location = a JOIN clustered_nodes q ON q.location = b
    WHERE p.cluster <= q.cluster
)
SELECT cluster_a, cluster_b, count(score) AS n_pairs, count(*) FILTER (score > 0) AS n_edges,
       coalesce(sum(score), 0)::BIGINT AS total_weight, n_edges / nullif(n_pairs, 0) AS link_density
FROM pairs
GROUP BY cluster_a, cluster_b
