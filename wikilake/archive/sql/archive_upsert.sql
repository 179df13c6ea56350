-- uses: last_write_wins
SELECT * EXCLUDE (record_id) FROM last_write_wins
UNION ALL
SELECT * FROM archive_pages ANTI JOIN page_records USING (page_id)
