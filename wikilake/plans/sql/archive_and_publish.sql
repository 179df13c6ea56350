-- uses: run_writes, run_failures
WITH attempts AS (
    SELECT run_id, coalesce(release_overwrite <> '', false) AS overwrite,
        strftime(make_timestamp(epoch_us(started_at)), '%Y.%m.%d') AS day,
        coalesce(nullif(release_tag, ''), day) AS tag,
        coalesce(nullif(release_asset, ''), 'archive-' || tag || '.zip') AS asset
    FROM crawl_runs ANTI JOIN run_failures USING (run_id)
    WHERE release_upload <> ''
), assets AS (
    SELECT tag, asset, coalesce(max(run_id) FILTER (overwrite), min(run_id)) AS run_id
    FROM attempts
    GROUP BY ALL
)
SELECT assets.*, w.* EXCLUDE (run_id, seq)
FROM assets
JOIN (SELECT * FROM run_writes UNION ALL BY NAME SELECT * FROM archive_pages) w
    ON w.run_id IS NULL OR w.run_id <= assets.run_id
QUALIFY row_number()
    OVER (PARTITION BY tag, asset, page_id ORDER BY w.run_id DESC NULLS LAST, seq DESC) = 1
