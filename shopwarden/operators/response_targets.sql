-- The log rows that a response can change.
SELECT * FROM {{all_logs}} WHERE key IS NOT NULL QUALIFY log_row = min(log_row) OVER (PARTITION BY email_type, key)
