WITH spelled AS (
    SELECT title, translate(trim(regexp_replace(title, '[ _]+', ' ', 'g'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM (SELECT title FROM archive_pages UNION SELECT title FROM title_requests)
), missed AS (
    SELECT namespace, title, spelling, count(*) AS requests
    FROM title_requests JOIN spelled USING (title) ANTI JOIN archive_pages USING (namespace, title)
    WHERE NOT by_prefix AND namespace IS NOT NULL
    GROUP BY ALL
)
SELECT m.namespace, m.title, requests, page_id AS likely_page_id, a.title AS likely_title
FROM missed m LEFT JOIN (FROM archive_pages JOIN spelled USING (title)) a USING (spelling)
QUALIFY row_number()
    OVER (PARTITION BY m.namespace, m.title ORDER BY retrieved_at DESC, page_id DESC) = 1
