-- uses: score_matrix
SELECT a AS location, hdi_a AS hdi, count(*) FILTER (a <> b AND score > 0) AS degree,
       sum(if(a <> b, score, 0))::BIGINT AS strength
FROM score_matrix
GROUP BY a, hdi_a
