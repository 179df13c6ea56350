-- uses: page_links, current_pages
WITH RECURSIVE members AS MATERIALIZED (
    SELECT title, is_article, target AS category
    FROM page_links JOIN current_pages USING (page_id)
    WHERE kind = 'category'
), below AS (
    SELECT * FROM members
    UNION
    SELECT below.title, below.is_article, members.category
    FROM below JOIN members ON members.title = below.category
), depths (category, depth) USING KEY (category) AS (
    SELECT 'Category:Contents', 0
    UNION ALL
    SELECT DISTINCT title, depth + 1 FROM depths JOIN members USING (category)
    WHERE title NOT IN (SELECT category FROM recurring.depths)
), categories AS (
    SELECT category FROM members
    UNION SELECT title FROM current_pages WHERE starts_with(title, 'Category:')
)
SELECT category,
    (SELECT count(*) FROM members m WHERE m.category = c.category AND is_article)
        AS direct_articles,
    (SELECT count(*) FROM below b WHERE b.category = c.category AND is_article) AS total_articles,
    (SELECT count(*) FROM below b WHERE b.category = c.category AND title <> c.category
        AND starts_with(title, 'Category:')) AS subcategories,
    depth
FROM categories c LEFT JOIN depths USING (category)
