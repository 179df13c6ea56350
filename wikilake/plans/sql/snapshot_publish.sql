WITH today AS (
    SELECT strftime(make_timestamp(epoch_us(min(started_at))), '%Y.%m.%d') AS tag,
        'archive-' || tag || '.zip' AS asset
    FROM crawl_runs
)
SELECT tag, asset, s.* EXCLUDE (snapshot_id)
FROM release_assets JOIN snapshot_pages s USING (snapshot_id)
UNION ALL
SELECT (SELECT tag FROM today), (SELECT asset FROM today), * FROM archive_pages
WHERE NOT EXISTS (SELECT 1 FROM today JOIN release_assets USING (tag, asset))
