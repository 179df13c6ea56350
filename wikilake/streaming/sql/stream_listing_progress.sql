-- uses: listing_batches
WITH turns AS (
    SELECT *, batch_no = count(*) FILTER (has_cursor AND batch_no >= 0) OVER (
        PARTITION BY run_id, ns_ord ORDER BY batch_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS has_turn,
        has_turn AND fault IS NULL AS is_accepted
    FROM listing_batches
)
SELECT run_id, ns_ord, CASE
        WHEN bool_or(has_turn AND fault IS NOT NULL) THEN 'failed'
        WHEN bool_or(is_accepted AND NOT has_cursor) THEN 'done'
        ELSE 'waiting'
    END AS state,
    count(*) AS received, count(*) FILTER (is_accepted) AS accepted,
    coalesce(sum(entry_count) FILTER (is_accepted), 0)::BIGINT AS entries,
    last(next_apcontinue ORDER BY batch_no) FILTER (is_accepted) AS resume_apcontinue
FROM turns
GROUP BY run_id, ns_ord
