-- uses: redirect_targets
SELECT *, coalesce(namespace = 0 AND content_model = 'wikitext' AND redirect IS NULL, false)
    AS is_article
FROM archive_pages LEFT JOIN redirect_targets USING (page_id)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY retrieved_at DESC, page_id DESC) = 1
