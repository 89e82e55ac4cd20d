WITH known AS (
    SELECT id FROM {{all_logs}} UNION SELECT {{trimmed: seller_id}} FROM email_tracking
)
SELECT request_id,
       CASE WHEN action = 'updateResponse' OR (action = 'open' AND r.tracking_id IS NOT NULL)
                 OR (action = 'viewHistory' AND r.seller_id IS NOT NULL)
            THEN action ELSE 'other' END AS kind,
       CASE WHEN kind = 'other' THEN 'ignored'
            WHEN kind = 'viewHistory' THEN if(k.id IS NULL, 'not_found', 'found')
            WHEN kind = 'open' AND m.tracking_id IS NULL THEN 'unknown_id'
            WHEN kind = 'open' THEN if(ts < m.sent_at, 'too_early', 'applied')
            WHEN r.seller_id IS NULL OR r.email_type IS NULL THEN 'invalid'
            WHEN {{severity: r.email_type}} IS NULL THEN 'unknown_type'
            WHEN t.log_row IS NULL THEN 'unknown_seller'
            ELSE if(ts < t.sent_at, 'too_early', 'applied') END AS outcome
FROM {{request_parameters}} r
LEFT JOIN email_tracking m ON m.tracking_id = r.tracking_id
LEFT JOIN {{response_targets}} t ON t.email_type = r.email_type AND t.key = r.key
LEFT JOIN known k ON k.id = r.id
