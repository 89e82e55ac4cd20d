SELECT tracking_id, id AS seller_id,
       row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, tracking_id) AS message_no,
       email, email_type, coalesce({{tokyo_text: sent_at}}, '') AS sent_text,
       coalesce({{tokyo_text: opened_at}}, 'Not opened') AS opened_text,
       opened IS NOT DISTINCT FROM 'Yes' AS opened, coalesce(view_count, 0) AS views
FROM email_tracking JOIN {{requested_ids}} ON id = {{trimmed: seller_id}}
