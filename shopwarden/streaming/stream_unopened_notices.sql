SELECT tracking_id, seller_id, email_type, deadline
FROM (SELECT *, sent_at + INTERVAL 48 HOUR AS deadline FROM email_tracking) m
WHERE deadline <= TIMESTAMPTZ '2025-09-15 00:00:00+00'
  AND (opened_at BETWEEN sent_at AND deadline) IS NOT TRUE
  AND NOT EXISTS (
      FROM {{request_parameters}} r
      WHERE action = 'open' AND r.tracking_id = m.tracking_id AND ts BETWEEN sent_at AND deadline
  )
