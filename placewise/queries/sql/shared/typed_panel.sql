SELECT
$typed_columns
FROM panel
