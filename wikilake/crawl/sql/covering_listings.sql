-- The listings of the runs that cover their namespace.
-- uses: listing_batches
WITH checked AS (
    SELECT run_id, ns_ord, first(namespace) OVER listing AS namespace,
        batch_no = row_number() OVER listing - 1 AND fault IS NULL AND api_code IS NULL
            AND has_cursor = (lead(batch_no) OVER listing IS NOT NULL) AS fits
    FROM listing_batches
    WINDOW listing AS (PARTITION BY run_id, ns_ord ORDER BY batch_no)
)
SELECT DISTINCT namespace, run_id, ns_ord FROM checked
QUALIFY bool_and(fits) OVER (PARTITION BY namespace, run_id)
