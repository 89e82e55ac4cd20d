WITH messages AS (
    SELECT *, {{tokyo_week: sent_at}} AS send_week,
           CASE WHEN opened = 'Yes' THEN coalesce(view_count, 0) + hits
                WHEN opened = 'No' AND hits > 0 THEN hits END AS seen
    FROM {{counted_opens}}
    WHERE sent_at IS NOT NULL AND {{severity: email_type}} > 0
), slots AS (
    SELECT DISTINCT send_week, unnest(['Send First Warning', 'Send Last Warning', 'Send Suspension Notice']) AS email_type
    FROM messages
)
SELECT send_week, email_type, count(tracking_id) AS sent, count(seen) AS opened,
       coalesce(sum(seen), 0)::BIGINT AS views, count(seen) / nullif(sent, 0) AS open_rate
FROM slots LEFT JOIN messages USING (send_week, email_type)
GROUP BY send_week, email_type
