-- Updates from links (origin 1) and staff (origin 2) that reach a notice, numbered in the order they apply.
WITH updates AS (
    SELECT ts, 1 AS origin, request_id AS update_id, key, email_type, status, notes
    FROM {{request_parameters}} WHERE action = 'updateResponse'
    UNION ALL
    SELECT ts, 2, update_id, {{number_key: {{trimmed: seller_id}}}}, email_type, {{trimmed: status}}, {{trimmed: notes}}
    FROM manual_updates
)
SELECT u.*, t.log_row, row_number() OVER (PARTITION BY u.email_type, t.log_row ORDER BY ts, origin, update_id) AS step
FROM updates u JOIN {{response_targets}} t USING (email_type, key)
WHERE status <> '' AND (ts >= t.sent_at OR t.sent_at IS NULL)
