-- The three logs, with each seller's trimmed `id` and its loose `key`.
SELECT *, nullif({{trimmed: seller_id}}, '') AS id, {{number_key: id}} AS key
FROM (
    SELECT 'Send First Warning' AS email_type, * FROM first_warning_log
    UNION ALL SELECT 'Send Last Warning', * FROM last_warning_log
    UNION ALL SELECT 'Send Suspension Notice', * FROM suspension_log
)
