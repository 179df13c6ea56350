-- uses: listing_batches
SELECT run_id, ns_ord, batch_no, pos::INT AS pos, namespace,
    CASE WHEN is_object THEN coalesce((item ->> 'pageid')::BIGINT, 0) END AS listed_page_id,
    CASE WHEN is_object THEN coalesce((item ->> 'ns')::INT, 0) END AS listed_ns,
    CASE WHEN is_object THEN coalesce(item ->> 'title', '') END AS title,
    next_apcontinue
FROM (
    SELECT *, json_type(item) = 'OBJECT' AS is_object
    FROM (SELECT *, unnest(items) AS item, unnest(range(entry_count)) AS pos FROM listing_batches)
)
