WITH RECURSIVE held AS MATERIALIZED (
    SELECT page_id, title FROM snapshot_pages
    UNION SELECT page_id, title FROM archive_pages
    UNION SELECT page_id, title FROM page_records
), related AS (
    SELECT page_id, page_id AS other FROM held
    UNION
    SELECT related.page_id, b.page_id
    FROM related JOIN held a ON a.page_id = other JOIN held b ON b.title = a.title AND a.title <> ''
), members AS (
    SELECT page_id, min(other) AS family_id FROM related GROUP BY page_id
), families AS (
    SELECT family_id, count(DISTINCT page_id) AS family_pages,
        count(DISTINCT nullif(title, '')) AS family_titles
    FROM members JOIN held USING (page_id)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
