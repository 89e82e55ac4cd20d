-- All columns but the tracking ID, whose value is the library's own choice.
SELECT date_kpi AS date_text, seller_id, email_type, email, recipient_pos, recipient FROM {{message_recipients}}
