WITH hits AS (
    SELECT tracking_id, ts,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY tracking_id ORDER BY ts) > 1800000000 AS after_pause
    FROM {{stream_request_routing}} WHERE kind = 'open'
)
SELECT tracking_id, min(ts) AS first_hit, max(ts) AS last_hit, count(*) AS hits
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY tracking_id ORDER BY ts) AS session FROM hits)
GROUP BY tracking_id, session
