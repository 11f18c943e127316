-- uses: typed_panel
SELECT * FROM typed_panel WHERE date IN (FROM study_dates)
