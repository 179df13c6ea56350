SELECT DISTINCT response_id, title,
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%SZ') AS retrieved_at
FROM page_responses
