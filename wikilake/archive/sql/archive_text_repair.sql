WITH donors AS (
    SELECT page_id, rev_id, text
    FROM (SELECT * FROM snapshot_pages UNION ALL BY NAME SELECT * FROM page_records)
    WHERE lower(rev_sha1) = sha1(text)
)
SELECT page_id, a.rev_id AS archived_rev_id,
    CASE WHEN d.rev_id = a.rev_id THEN 'same_revision' WHEN d.text IS NULL THEN 'none'
        ELSE 'other_revision' END AS repair,
    d.rev_id AS donor_rev_id, d.text
FROM archive_pages a LEFT JOIN donors d USING (page_id)
WHERE lower(rev_sha1) IS DISTINCT FROM sha1(a.text) AND (a.text = '' OR rev_sha1 <> '')
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY repair <> 'same_revision', d.rev_id DESC NULLS LAST, d.text) = 1
