-- All columns but the digest itself, whose wording is the library's own.
SELECT id AS seller_id, o.seller_id IS NOT NULL AS found,
       coalesce(messages, 0) AS messages, coalesce(notices, 0) AS notices, seller_name
FROM {{requested_ids}} r
LEFT JOIN {{seller_case_overview}} o ON o.seller_id = r.id
LEFT JOIN (
    SELECT id, first(seller_name ORDER BY sent_at DESC NULLS LAST, {{severity: email_type}}, log_row) AS seller_name
    FROM {{all_logs}} GROUP BY id
) USING (id)
