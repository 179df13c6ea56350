-- uses: listing_decode, final_responses, page_projection
SELECT e.run_id, ns_ord, batch_no, pos, listed_page_id, p.page_id AS fetched_page_id,
    e.title AS listed_title, p.title AS fetched_title,
    e.namespace AS requested_ns, p.namespace AS fetched_ns
FROM listing_decode e
JOIN final_responses USING (run_id, title)
JOIN page_projection p USING (response_id)
WHERE listed_page_id <> p.page_id OR e.title <> p.title OR e.namespace <> p.namespace
