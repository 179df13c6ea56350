-- uses: final_responses
WITH titles AS (
    SELECT title, max(run_id) AS last_run_id, arg_max(outcome, run_id) AS reason,
        max(run_id) FILTER (outcome = 'ok') AS last_ok_run_id
    FROM final_responses
    GROUP BY title
)
SELECT titles.*, count(DISTINCT run_id) AS failed_runs, count(DISTINCT response_id) AS attempts
FROM titles JOIN page_responses USING (title)
WHERE reason <> 'ok' AND (last_ok_run_id IS NULL OR run_id > last_ok_run_id)
GROUP BY ALL
