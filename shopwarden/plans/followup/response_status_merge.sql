WITH answers AS (
    SELECT email_type, log_row, max(ts) AS ts, arg_max(status, step) AS status,
           arg_max(notes, step) FILTER (notes <> '') AS notes
    FROM {{accepted_updates}}
    GROUP BY email_type, log_row
)
SELECT email_type, log_row, seller_id, sent_at, coalesce(ts, responded_at) AS responded_at,
       if(ts IS NULL, response_received, 'Yes') AS response_received,
       coalesce(status, resolution_status) AS resolution_status, coalesce(a.notes, l.notes) AS notes
FROM {{all_logs}} l LEFT JOIN answers a USING (email_type, log_row)
