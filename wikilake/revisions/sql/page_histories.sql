-- Each revision once, numbered in its page's order.
SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_time, rev_id) AS number
FROM (SELECT DISTINCT * FROM page_revisions)
