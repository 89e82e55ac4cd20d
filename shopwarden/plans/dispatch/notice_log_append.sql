-- All columns but the row number, which only has to be new and higher than all before it.
SELECT row_no, recipient_pos, email_type, seller_id, seller_name, recipient AS email,
       {{plain_decimal: defective_rate_30d}} AS defective_rate, defective_30d_label AS defective_label,
       {{plain_decimal: appearance_issue_rate_30d}} AS appearance_rate, appearance_issue_label AS appearance_label,
       {{plain_integer: consecutive_defective_weeks}} AS consecutive_defective_weeks,
       {{plain_integer: consecutive_appearance_weeks}} AS consecutive_appearance_weeks,
       TIMESTAMPTZ '2025-09-15 00:00:00+00' AS sent_at, NULL::TIMESTAMPTZ AS responded_at,
       'No' AS response_received, 'Pending' AS resolution_status, '' AS notes
FROM {{message_recipients}}
