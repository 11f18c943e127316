-- uses: dated_points
SELECT * FROM dated_points
