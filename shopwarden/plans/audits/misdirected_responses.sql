WITH notices AS (SELECT *, {{tokyo_week: sent_at}} AS week FROM {{all_logs}}),
latest AS (
    SELECT origin, update_id, email_type, key, u.log_row, max(week) AS week
    FROM {{accepted_updates}} u JOIN notices n USING (email_type, key)
    WHERE sent_at <= ts
    GROUP BY ALL
)
SELECT if(origin = 2, 'staff', 'link') AS source, update_id, l.email_type, l.log_row AS changed_row,
       min(meant.log_row) AS meant_row, (l.week - changed.week) // 7 AS weeks_apart
FROM latest l
JOIN notices changed ON changed.email_type = l.email_type AND changed.log_row = l.log_row
JOIN notices meant ON meant.email_type = l.email_type AND meant.key = l.key AND meant.week = l.week
WHERE l.week > changed.week
GROUP BY ALL
