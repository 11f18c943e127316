SELECT
$typed_columns, revision_id, received_at
FROM panel_revisions
