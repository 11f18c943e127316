-- uses: score_matrix
SELECT score, count(*) AS n_cells FROM score_matrix GROUP BY score
