WITH texts AS (
    SELECT min(snapshot_id) AS added_by, strlen(text) AS bytes FROM snapshot_pages GROUP BY text
)
SELECT snapshot_id, count(*) AS pages, sum(strlen(text))::BIGINT AS text_bytes,
    (SELECT count(*) FROM texts WHERE added_by = snapshot_id) AS new_texts,
    (SELECT coalesce(sum(bytes), 0)::BIGINT FROM texts WHERE added_by = snapshot_id) AS new_bytes,
    (SELECT sum(bytes)::BIGINT FROM texts WHERE added_by <= snapshot_id) AS stored_bytes
FROM snapshot_pages
GROUP BY snapshot_id
