-- uses: page_histories
WITH RECURSIVE descended AS (
    SELECT rev_id, page_id, rev_id AS root_rev_id, 0::BIGINT AS depth,
        coalesce(parent_id = 0, false) AS complete
    FROM page_histories r
    WHERE NOT EXISTS (
        SELECT 1 FROM page_histories p
        WHERE p.page_id = r.page_id AND p.rev_id = r.parent_id AND p.rev_id < r.rev_id)
    UNION ALL
    SELECT r.rev_id, r.page_id, root_rev_id, depth + 1, complete
    FROM descended p
    JOIN page_histories r
        ON p.page_id = r.page_id AND p.rev_id = r.parent_id AND p.rev_id < r.rev_id
)
SELECT * FROM descended
