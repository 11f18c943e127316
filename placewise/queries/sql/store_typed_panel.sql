-- uses: typed_panel
SELECT * FROM typed_panel
