-- uses: snapshot_series
WITH placed AS (
    SELECT *, number - row_number()
        OVER (PARTITION BY page_id, namespace, title, rev_id, text ORDER BY number) AS stretch
    FROM snapshot_pages JOIN snapshot_series USING (snapshot_id)
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY min(number)) AS version,
    min(snapshot_id) AS valid_from, last(next_id ORDER BY number) AS valid_to,
    namespace, title, rev_id, strlen(text) AS text_bytes, max(retrieved_at) AS last_retrieved_at
FROM placed
GROUP BY page_id, namespace, title, rev_id, text, stretch
