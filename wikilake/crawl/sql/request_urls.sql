-- uses: listing_decode
WITH asked AS (
    SELECT run_id, 'listing' AS kind, concat(
        'list=allpages&apnamespace=', namespace, '&aplimit=max',
        '&continue=' || url_encode(sent_continue)
            || '&apcontinue=' || url_encode(coalesce(sent_apcontinue, ''))) AS parameters
    FROM listing_responses
    UNION
    SELECT run_id, 'page', 'titles=' || url_encode(title)
        || '&prop=revisions&rvlimit=1&rvprop=content|ids|timestamp|size|sha1&rvslots=*'
    FROM listing_decode
    WHERE title IS NOT NULL
)
SELECT run_id, api_url || '?action=query&format=json&' || replace(parameters, '%20', '+') AS url,
    kind, nullif(user_agent, '') AS user_agent
FROM asked JOIN crawl_runs USING (run_id)
