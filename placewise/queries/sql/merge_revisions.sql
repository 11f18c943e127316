-- uses: merged_panel
SELECT * FROM merged_panel
