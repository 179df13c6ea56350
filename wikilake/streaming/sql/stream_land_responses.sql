SELECT DISTINCT response_id, run_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
    title, status, sha1(body) AS body_sha1,
    epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000 AS late
FROM page_responses
