-- uses: page_histories
WITH gaps AS (
    SELECT *, epoch_us(rev_time) - lag(epoch_us(rev_time))
        OVER (PARTITION BY page_id ORDER BY number) > 1800000000 AS after_quiet
    FROM page_histories
), bursts AS (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY page_id ORDER BY number) AS burst
    FROM gaps
)
SELECT page_id, min(rev_time) AS started_at, max(rev_time) AS ended_at, count(*) AS edits,
    arg_max(rev_id, number) AS last_rev_id
FROM bursts
GROUP BY page_id, burst
