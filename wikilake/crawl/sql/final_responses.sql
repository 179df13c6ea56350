-- uses: page_outcomes
SELECT * FROM page_outcomes
QUALIFY row_number() OVER (PARTITION BY run_id, title ORDER BY response_id DESC) = 1
