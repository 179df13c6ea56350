-- uses: page_links, current_pages
WITH articles AS (
    SELECT page_id, title FROM current_pages WHERE is_article
), reaches AS (
    SELECT DISTINCT l.page_id AS source, b.page_id AS target
    FROM page_links l
    SEMI JOIN articles USING (page_id)
    JOIN current_pages named ON named.page_id = target_page_id
    JOIN articles b ON b.title = coalesce(named.redirect, named.title)
    WHERE kind = 'link' AND l.page_id <> b.page_id
), counted AS (
    SELECT *, (SELECT count(*) FROM reaches WHERE target = page_id) AS links_in,
        (SELECT count(*) FROM reaches WHERE source = page_id) AS links_out
    FROM articles
)
SELECT * FROM counted WHERE links_in = 0 OR links_out = 0
