-- The job recounts its candidates, so its answer is the exact one.
WITH counts AS (
    SELECT tracking_id, count(*) AS approx_hits FROM {{request_parameters}}
    WHERE action = 'open' AND tracking_id IS NOT NULL GROUP BY tracking_id
)
SELECT c.tracking_id, approx_hits, t.tracking_id IS NOT NULL AS is_known, seller_id
FROM counts c LEFT JOIN email_tracking t ON t.tracking_id = c.tracking_id
WHERE approx_hits * 200 >= (SELECT sum(approx_hits) FROM counts)
