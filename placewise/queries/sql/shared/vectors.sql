-- uses: points
SELECT location, [*COLUMNS('^z_')] AS vector FROM points
