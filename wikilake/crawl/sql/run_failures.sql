-- The first listing of each run in which a bad batch was read.
-- uses: listing_cutoff
SELECT run_id, min(ns_ord) AS failed_ns_ord
FROM listing_cutoff
WHERE ending IN ('transport', 'status', 'decode')
GROUP BY run_id
