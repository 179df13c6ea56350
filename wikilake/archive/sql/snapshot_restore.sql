WITH base AS (
    SELECT * FROM release_assets WHERE published_at <= TIMESTAMPTZ '2024-06-01 00:00:00Z'
    ORDER BY published_at DESC, snapshot_id DESC LIMIT 1
), candidates AS (
    SELECT * EXCLUDE (snapshot_id), 'snapshot' AS origin
    FROM snapshot_pages SEMI JOIN base USING (snapshot_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (fetched_at), 'record' AS origin,
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%SZ') AS retrieved_at
    FROM page_records
    WHERE fetched_at <= TIMESTAMPTZ '2024-06-01 00:00:00Z'
        AND fetched_at > ALL (SELECT published_at FROM base)
)
SELECT * EXCLUDE (record_id) FROM candidates
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY record_id DESC NULLS LAST) = 1
