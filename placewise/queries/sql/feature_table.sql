-- uses: points
SELECT * FROM points
