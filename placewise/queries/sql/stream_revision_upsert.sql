-- uses: winning_revisions
SELECT * FROM winning_revisions
