SELECT snapshot_id, row_number() OVER series AS number,
    lag(snapshot_id) OVER series AS previous_id, lead(snapshot_id) OVER series AS next_id
FROM (SELECT DISTINCT snapshot_id FROM snapshot_pages)
WINDOW series AS (ORDER BY snapshot_id)
