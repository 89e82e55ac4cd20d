WITH messages AS (
    SELECT {{trimmed: seller_id}} AS id, count(*) AS messages, count(*) FILTER (opened = 'Yes') AS opened,
           max(sent_at) AS last_message
    FROM email_tracking GROUP BY 1
), notices AS (
    SELECT id, count(*) AS notices, count(*) FILTER (response_received = 'Yes') AS answered,
           count(*) FILTER (response_received = 'Yes' AND resolution_status = 'Resolved') AS resolved,
           arg_max(email_type, {{severity: email_type}}) AS furthest_stage, max(sent_at) AS last_notice,
           min(sent_at) FILTER (response_received IS DISTINCT FROM 'Yes') AS oldest_unanswered_at
    FROM {{all_logs}} GROUP BY id
)
SELECT id AS seller_id, coalesce(m.messages, 0) AS messages, coalesce(opened, 0) AS opened_messages,
       coalesce(n.notices, 0) AS notices, coalesce(answered, 0) AS answered, coalesce(resolved, 0) AS resolved,
       furthest_stage, greatest(last_message, last_notice) AS last_sent_at, oldest_unanswered_at
FROM messages m FULL JOIN notices n USING (id)
WHERE id <> ''
