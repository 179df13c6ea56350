-- uses: current_pages
WITH parts AS (
    SELECT page_id, string_split(text, '://') AS pieces
    FROM current_pages
    WHERE content_model = 'wikitext'
), cited AS (
    SELECT page_id,
        lower(regexp_extract(unnest(pieces[:-2]), '[Hh][Tt][Tt][Pp][Ss]?$')) AS scheme,
        lower(rtrim(regexp_extract(unnest(pieces[2:]), '^[A-Za-z0-9.\-]*'), '.')) AS host
    FROM parts
)
SELECT host, count(*) AS citations, count(*) FILTER (scheme = 'http') AS insecure,
    count(DISTINCT page_id) AS pages, min(page_id) AS first_page_id
FROM cited
WHERE scheme <> '' AND host <> ''
GROUP BY host
