SELECT page_id, rev_id, parent_id, rev_time, rev_size, rev_sha1 FROM page_revisions
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rev_time DESC, rev_id DESC) = 1
