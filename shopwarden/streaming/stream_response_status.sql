SELECT email_type, log_row, count(*) AS updates, max(ts) AS responded_at,
       arg_max(status, step) AS resolution_status, arg_max(notes, step) AS notes
FROM {{accepted_updates}}
WHERE origin = 1
GROUP BY email_type, log_row
