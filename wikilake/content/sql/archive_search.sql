-- uses: current_pages
WITH articles AS (
    SELECT page_id, title, regexp_extract_all(text, '[\pL0-9]+') AS words, len(words) AS length
    FROM current_pages
    WHERE is_article
), hits AS (
    SELECT page_id, title, length, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (
        SELECT *, translate(unnest(words),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
        FROM articles
    )
    WHERE term IN ('river', 'tower', 'winter')
    GROUP BY page_id, title, length, term
)
SELECT page_id, title, count(*)::INT AS matched, sum(
    ln(1 + ((SELECT count(*) FROM articles) - n + 0.5) / (n + 0.5))
    * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM articles)))
) AS score
FROM hits
GROUP BY page_id, title
