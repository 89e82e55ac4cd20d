SELECT row_no, recipient_pos, email_type, recipient, send_no,
       DATE '2025-09-15' + ((send_no - 1) // 100)::INT AS send_date,
       email_type = 'Send Suspension Notice' AND send_date > DATE '2025-09-17' AS after_suspension
FROM (
    SELECT *, row_number() OVER (ORDER BY {{severity: email_type}} DESC, row_no, recipient_pos) AS send_no
    FROM {{message_recipients}}
)
