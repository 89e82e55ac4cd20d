WITH updates AS (
    SELECT update_id, ts, email_type, coalesce({{trimmed: seller_id}}, '') AS id,
           coalesce({{trimmed: status}}, '') AS status, {{number_key: id}} AS key
    FROM manual_updates
), judged AS (
    SELECT u.*, log_row,
           CASE WHEN u.id = '' THEN 'no_seller_id'
                WHEN u.key NOT IN (SELECT key FROM {{response_targets}}) THEN 'unknown_seller'
                WHEN log_row IS NULL THEN 'type_not_sent'
                WHEN status = '' THEN 'no_status'
                WHEN ts < sent_at THEN 'too_early'
                ELSE 'applied' END AS outcome
    FROM updates u LEFT JOIN {{response_targets}} t USING (email_type, key)
)
SELECT update_id, id AS seller_id, status, log_row, outcome,
       outcome = 'applied'
           AND row_number() OVER (PARTITION BY email_type, log_row, outcome ORDER BY ts DESC, update_id DESC) = 1
           AS is_final
FROM judged
