WITH held AS (
    SELECT * FROM snapshot_pages WHERE snapshot_id <> (SELECT max(snapshot_id) FROM release_assets)
    UNION ALL
    SELECT (SELECT max(snapshot_id) FROM release_assets), * FROM archive_pages
)
SELECT tag, asset, held.* EXCLUDE (snapshot_id) FROM release_assets JOIN held USING (snapshot_id)
