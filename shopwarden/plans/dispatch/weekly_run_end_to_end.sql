WITH messages AS (
    SELECT DISTINCT seller_id, final_email_action AS email_type, email
    FROM {{weekly_quality_report}}
    WHERE final_email_action <> 'No Action'
)
SELECT seller_id, email_type, email, recipient_pos, recipient FROM {{address_pieces: messages}} WHERE is_valid
