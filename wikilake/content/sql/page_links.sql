-- uses: markup, current_pages
SELECT m.page_id, kind, target, count(*) AS occurrences, named.page_id AS target_page_id
FROM markup m
SEMI JOIN current_pages USING (page_id)
LEFT JOIN current_pages named ON named.title = target
WHERE kind <> 'redirect'
GROUP BY ALL
