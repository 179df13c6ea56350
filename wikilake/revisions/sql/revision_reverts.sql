-- uses: page_histories
SELECT r.rev_id, r.page_id, restored.rev_id AS restored_rev_id,
    r.number - restored.number - 1 AS undone,
    (epoch_us(r.rev_time) - epoch_us(first_undone.rev_time)) // 1000000 AS seconds_live,
    coalesce(held.number > restored.number AND held.number < r.number, false) AS archived_undone
FROM page_histories r
ASOF JOIN page_histories restored
    ON restored.page_id = r.page_id AND restored.rev_sha1 = r.rev_sha1
    AND restored.number < r.number
JOIN page_histories first_undone
    ON first_undone.page_id = r.page_id AND first_undone.number = restored.number + 1
LEFT JOIN (SELECT * FROM page_histories SEMI JOIN archive_pages USING (page_id, rev_id)) held
    ON held.page_id = r.page_id
WHERE r.rev_sha1 <> '' AND undone > 0
