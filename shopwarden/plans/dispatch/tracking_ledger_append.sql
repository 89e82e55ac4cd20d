-- All columns but the tracking ID and the link that holds it.
SELECT row_no, email, seller_id, email_type, TIMESTAMPTZ '2025-09-15 00:00:00+00' AS sent_at,
       NULL::TIMESTAMPTZ AS opened_at, 'No' AS opened, 0::BIGINT AS view_count
FROM {{sheet_messages}}
