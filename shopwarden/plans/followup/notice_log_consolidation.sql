SELECT * EXCLUDE (id, key) REPLACE (response_received IS NOT DISTINCT FROM 'Yes' AS response_received),
       key IS NOT NULL AND log_row = min(log_row) OVER (PARTITION BY email_type, key) AS is_response_target
FROM {{all_logs}}
