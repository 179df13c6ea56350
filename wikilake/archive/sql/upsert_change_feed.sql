WITH paired AS (
    SELECT *, lag({'namespace': namespace, 'title': title, 'text': text, 'rev_id': rev_id})
        OVER (PARTITION BY page_id ORDER BY record_id NULLS FIRST) AS old
    FROM (SELECT DISTINCT * FROM page_records UNION ALL BY NAME SELECT * FROM archive_pages)
)
SELECT record_id, page_id, CASE
        WHEN old IS NULL THEN 'insert'
        WHEN text = '' AND old.text <> '' THEN 'blanked'
        WHEN rev_id < old.rev_id THEN 'rollback'
        WHEN rev_id IS DISTINCT FROM old.rev_id OR text <> old.text THEN 'edit'
        ELSE 'refresh'
    END AS change,
    coalesce(namespace <> old.namespace OR title <> old.title, false) AS moved,
    old.rev_id AS old_rev_id, rev_id AS new_rev_id, old.title AS old_title, title AS new_title
FROM paired
WHERE record_id IS NOT NULL
