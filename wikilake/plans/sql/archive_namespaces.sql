-- uses: run_writes
SELECT * EXCLUDE (run_id, seq)
FROM (SELECT * FROM run_writes UNION ALL BY NAME SELECT * FROM archive_pages)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY run_id DESC NULLS LAST, seq DESC) = 1
