WITH due AS (
    SELECT date_kpi AS week_monday, {{shown_id: seller_id}} AS seller_id, final_action AS email_type, count(*) AS n
    FROM {{home_streaks}} WHERE final_action <> 'No Action' GROUP BY 1, 2, 3
), sent AS (
    SELECT {{tokyo_week: sent_at}} AS week_monday, {{trimmed: seller_id}} AS seller_id, email_type, count(*) AS n
    FROM email_tracking
    WHERE seller_id IS NOT NULL AND sent_at IS NOT NULL AND {{severity: email_type}} > 0 GROUP BY 1, 2, 3
)
SELECT week_monday, seller_id, email_type, coalesce(due.n, 0) AS sellers_due, coalesce(sent.n, 0) AS messages,
       CASE WHEN due.n IS NULL THEN 'not_due' WHEN sent.n IS NULL THEN 'not_sent' ELSE 'matched' END AS verdict
FROM due FULL JOIN sent USING (week_monday, seller_id, email_type)
