-- uses: markup
SELECT page_id, target AS redirect FROM markup WHERE kind = 'redirect'
