WITH listed AS (
    SELECT tracking_id, email_type, sent_at, opened, recipient, {{trimmed: seller_id}} AS id, {{number_key: id}} AS key
    FROM {{address_pieces: {{open_tracking_merge}}}}
    WHERE recipient <> ''
), carriers AS (
    SELECT l.email_type, log_row, tracking_id, coalesce(opened = 'Yes', false) AS opened
    FROM {{all_logs}} l
    JOIN listed m ON m.key = l.key AND m.email_type = l.email_type AND m.recipient = {{trimmed: l.email}}
    WHERE epoch_us(l.sent_at) - epoch_us(m.sent_at) BETWEEN 0 AND 600000000
    QUALIFY row_number() OVER (PARTITION BY l.email_type, log_row ORDER BY m.sent_at DESC, tracking_id) = 1
)
SELECT email_type, log_row, tracking_id, opened, response_received, resolution_status,
       CASE WHEN response_received = 'Yes' THEN if(resolution_status = 'Resolved', 'resolved', 'answered')
            WHEN tracking_id IS NULL THEN 'untracked'
            WHEN opened THEN 'opened'
            ELSE 'unopened' END AS stage
FROM {{response_status_merge}} LEFT JOIN carriers USING (email_type, log_row)
