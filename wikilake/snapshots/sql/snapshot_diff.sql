-- uses: snapshot_series
WITH placed AS (
    SELECT * FROM snapshot_pages JOIN snapshot_series USING (snapshot_id)
)
SELECT snapshot_id, page_id,
    CASE WHEN o.text IS NULL THEN 'added' WHEN n.text IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        CASE WHEN o.namespace IS DISTINCT FROM n.namespace THEN 'namespace' END,
        CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
        CASE WHEN o.text IS DISTINCT FROM n.text THEN 'text' END,
        CASE WHEN o.rev_id IS DISTINCT FROM n.rev_id THEN 'rev_id' END,
        CASE WHEN o.parent_id IS DISTINCT FROM n.parent_id THEN 'parent_id' END,
        CASE WHEN o.rev_timestamp IS DISTINCT FROM n.rev_timestamp THEN 'rev_timestamp' END,
        CASE WHEN o.rev_sha1 IS DISTINCT FROM n.rev_sha1 THEN 'rev_sha1' END,
        CASE WHEN o.rev_size IS DISTINCT FROM n.rev_size THEN 'rev_size' END,
        CASE WHEN o.content_model IS DISTINCT FROM n.content_model THEN 'content_model' END,
        CASE WHEN o.content_format IS DISTINCT FROM n.content_format THEN 'content_format' END
    ) END AS changed_columns,
    o.title AS old_title, n.title AS new_title, o.rev_id AS old_rev_id, n.rev_id AS new_rev_id,
    coalesce(strlen(n.text), 0) - coalesce(strlen(o.text), 0) AS byte_change
FROM (SELECT * REPLACE (next_id AS snapshot_id) FROM placed WHERE next_id IS NOT NULL) o
FULL JOIN (SELECT * FROM placed WHERE previous_id IS NOT NULL) n USING (snapshot_id, page_id)
WHERE changed_columns IS DISTINCT FROM ''
