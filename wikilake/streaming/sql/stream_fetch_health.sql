-- uses: page_outcomes
SELECT run_id, to_timestamp(epoch_us(fetched_at) // 600000000 * 600) AS window_start,
    count(*) AS requests,
    count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'transport') AS transport,
    count(*) FILTER (outcome = 'decode') AS decode,
    count(*) FILTER (outcome = 'no_revision') AS no_revision,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    5 * (requests - ok) > requests AS alert
FROM page_outcomes
GROUP BY run_id, window_start
