-- Every link, call and leading redirect in any wikitext, with its clean target.
WITH texts AS (
    SELECT page_id, text FROM archive_pages WHERE content_model = 'wikitext'
), written AS (
    SELECT page_id, 'link' AS form,
        unnest(regexp_extract_all(text, '\[\[([^\[\]{}|<>\n]*)(?:\||\]\])', 1)) AS name
    FROM texts
    UNION ALL
    SELECT page_id, 'template', unnest(regexp_extract_all(
        regexp_replace(text, '\{{3,}', '{', 'g'), '\{\{([^\[\]{}|<>#:]*)(?:\||\}\})', 1))
    FROM texts
    UNION ALL
    SELECT page_id, 'redirect',
        regexp_extract(text, '^#(?i:REDIRECT) *\[\[([^\[\]{}|<>\n]*)(?:\||\]\])', 1)
    FROM texts
), cleaned AS (
    SELECT *, regexp_replace(split_part(name, '#', 1), '[ _\n]+', ' ', 'g') AS spaced,
        rtrim(ltrim(spaced, ' :'), ' ') AS bare,
        CASE WHEN bare[1] BETWEEN 'a' AND 'z' THEN upper(bare[1]) || bare[2:] ELSE bare END AS clean
    FROM written
)
SELECT page_id,
    CASE WHEN form = 'link' AND starts_with(clean, 'Category:') AND ltrim(spaced, ' ')[1] <> ':'
        THEN 'category' ELSE form END AS kind,
    CASE WHEN form = 'template' THEN 'Template:' || clean ELSE clean END AS target
FROM cleaned
WHERE clean <> ''
