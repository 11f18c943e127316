-- uses: score_matrix
SELECT hdi_a AS hdi_low, hdi_b AS hdi_high, score AS weight, count(DISTINCT a) AS n_low, count(DISTINCT b) AS n_high,
       count(*) FILTER (hdi_a < hdi_b OR a < b) AS n_edges
FROM score_matrix
WHERE hdi_a <= hdi_b AND score > 0
GROUP BY hdi_a, hdi_b, score
