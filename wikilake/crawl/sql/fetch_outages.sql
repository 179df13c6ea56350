WITH marked AS (
    SELECT DISTINCT *, error IS NOT NULL OR status IS DISTINCT FROM 200 AS down FROM page_responses
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, response_id)
        - row_number() OVER (PARTITION BY run_id, down ORDER BY fetched_at, response_id) AS stretch
    FROM marked
)
SELECT run_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS responses,
    count(error) AS transport_errors, count(DISTINCT title) AS titles
FROM stretches
WHERE down
GROUP BY run_id, stretch
HAVING count(*) >= 5
