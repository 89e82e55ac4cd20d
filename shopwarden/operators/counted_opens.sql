-- Tracking rows with the number and first time of the hits that count.
SELECT t.*, count(r.request_id) AS hits, min(r.ts) AS first_hit
FROM email_tracking t
LEFT JOIN (SELECT * FROM {{request_parameters}} WHERE action = 'open') r
       ON r.tracking_id = t.tracking_id AND r.ts >= coalesce(t.sent_at, '-infinity')
GROUP BY ALL
