-- uses: typed_panel, winning_revisions
SELECT * FROM winning_revisions
UNION ALL
SELECT p.*, NULL FROM typed_panel p ANTI JOIN winning_revisions USING (iso_code, date)
