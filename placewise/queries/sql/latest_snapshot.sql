-- uses: latest
SELECT * FROM latest
