WITH logs AS {{all_logs}},
with_last AS (
    SELECT *, (
        SELECT max(w.sent_at) FROM logs w
        WHERE w.email_type = 'Send Last Warning' AND w.key = s.key AND w.sent_at < s.sent_at
    ) AS last_warning_at
    FROM logs s WHERE email_type = 'Send Suspension Notice'
), with_first AS (
    SELECT *, (
        SELECT max(w.sent_at) FROM logs w
        WHERE w.email_type = 'Send First Warning' AND w.key = s.key AND w.sent_at < coalesce(s.last_warning_at, s.sent_at)
    ) AS first_warning_at
    FROM with_last s
)
SELECT log_row, seller_id, first_warning_at, last_warning_at,
       CASE WHEN sent_at IS NULL OR key IS NULL THEN 'unknown'
            WHEN last_warning_at IS NULL THEN if(first_warning_at IS NULL, 'no_warning', 'no_last_warning')
            ELSE if(first_warning_at IS NULL, 'no_first_warning', 'complete') END AS verdict
FROM with_first
