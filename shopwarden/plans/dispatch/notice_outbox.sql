-- All columns but the tracking ID, whose value is the library's own choice.
SELECT row_no, recipient_pos, recipient,
       replace(subject, '{seller_name}', seller_name) AS subject,
       replace(text_body, '{seller_name}', seller_name) AS text_body,
       'Quality Desk' AS sender_name, 'desk@market.example' AS reply_to
FROM {{message_recipients}} m
LEFT JOIN notice_templates t ON t.issue_variant = m.issue_variant AND t.email_type IN (m.email_type, 'Send First Warning')
QUALIFY row_number() OVER (PARTITION BY row_no, recipient_pos ORDER BY {{severity: t.email_type}} DESC, template_name) = 1
