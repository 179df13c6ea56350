-- uses: page_histories
WITH grown AS (
    SELECT *, rev_size - lag(rev_size, 1, 0) OVER (PARTITION BY page_id ORDER BY number) AS growth
    FROM page_histories
)
SELECT coalesce(namespace, -1) AS namespace,
    date_trunc('month', make_timestamp(epoch_us(rev_time)))::DATE AS month,
    count(*) AS edits, count(DISTINCT page_id) AS pages, count(*) FILTER (number = 1) AS new_pages,
    sum(greatest(growth, 0))::BIGINT AS bytes_added,
    sum(greatest(-growth, 0))::BIGINT AS bytes_removed
FROM grown LEFT JOIN archive_pages USING (page_id)
GROUP BY ALL
