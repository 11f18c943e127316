-- uses: typed_revisions
SELECT * EXCLUDE (received_at)
FROM typed_revisions
WHERE iso_code IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY received_at DESC, revision_id DESC) = 1
