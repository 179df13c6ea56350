SELECT * EXCLUDE (fetched_at),
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%SZ') AS retrieved_at
FROM page_records
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY record_id DESC) = 1
