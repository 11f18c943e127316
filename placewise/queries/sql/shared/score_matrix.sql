-- uses: nodes
SELECT a.location AS a, b.location AS b, a.hdi AS hdi_a, b.hdi AS hdi_b,
       greatest(0, 5 - round_even(abs(a.hdi - b.hdi) * 100, 0))::INT AS score
FROM nodes a, nodes b
