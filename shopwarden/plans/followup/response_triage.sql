SELECT email_type, log_row, seller_id,
       CASE WHEN response_received IS DISTINCT FROM 'Yes' THEN chr(9888) || chr(65039) || ' NEEDS RESPONSE'
            WHEN resolution_status IN ('Pending', 'In Progress') THEN '⏳ IN PROGRESS'
            WHEN resolution_status = 'Resolved' THEN '✅ RESOLVED'
            ELSE chr(8505) || chr(65039) || ' ' || upper(replace(coalesce(resolution_status, ''), 'ß', 'SS'))
       END AS action_required,
       CASE WHEN response_received IS DISTINCT FROM 'Yes' THEN 'no_response'
            WHEN resolution_status = 'Resolved' THEN 'resolved'
            WHEN resolution_status = 'In Progress' THEN 'in_progress'
            ELSE 'other' END AS row_class
FROM {{all_logs}}
