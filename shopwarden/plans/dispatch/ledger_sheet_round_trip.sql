WITH sheets AS (
    SELECT 'email_tracking' AS ledger, 1 + row_number() OVER (ORDER BY sent_at NULLS LAST, tracking_id) AS sheet_row,
           coalesce(COLUMNS(['tracking_id', 'seller_id', 'email', 'email_type', 'opened']), ''),
           sent_at, opened_at, view_count
    FROM email_tracking
    UNION ALL BY NAME
    SELECT ['first_warning_log', 'last_warning_log', 'suspension_log'][{{severity: email_type}}] AS ledger,
           1 + row_number() OVER (PARTITION BY email_type ORDER BY log_row) AS sheet_row,
           coalesce(COLUMNS('^(seller_.*|email|.*_label|response_received|resolution_status|notes)$'), ''),
           COLUMNS('_rate$|_weeks$'), sent_at, responded_at
    FROM {{all_logs}}
)
SELECT ledger, sheet_row, tracking_id, seller_id, seller_name, email, email_type,
       date_trunc('second', sent_at) AS sent_at, date_trunc('second', opened_at) AS opened_at, opened, view_count,
       defective_rate, defective_label, appearance_rate, appearance_label,
       consecutive_defective_weeks, consecutive_appearance_weeks,
       date_trunc('second', responded_at) AS responded_at, response_received, resolution_status, notes
FROM sheets
