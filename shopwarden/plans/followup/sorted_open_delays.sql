-- All the delays whose quantiles approx_time_to_open estimates.
WITH delays AS (
    SELECT {{tokyo_week: sent_at}} AS send_week, email_type,
           least(first_hit, if(opened_at >= sent_at, opened_at, NULL)) AS first_open,
           (epoch_us(first_open) - epoch_us(sent_at)) // 1000000 AS delay
    FROM {{counted_opens}}
)
SELECT send_week, email_type, list(delay ORDER BY delay) AS delays
FROM delays
WHERE delay IS NOT NULL AND {{severity: email_type}} > 0
GROUP BY send_week, email_type
