WITH in_tracking AS (
    SELECT {{trimmed: seller_id}} AS id, email_type, {{tokyo: sent_at}}::DATE AS send_date, recipient, count(*) AS n
    FROM {{address_pieces: email_tracking}} WHERE is_valid AND {{severity: email_type}} > 0 GROUP BY 1, 2, 3, 4
), in_logs AS (
    SELECT id, email_type, {{tokyo: sent_at}}::DATE AS send_date, coalesce({{trimmed: email}}, '') AS recipient,
           count(*) AS n
    FROM {{all_logs}} GROUP BY 1, 2, 3, 4
)
SELECT id AS seller_id, email_type, send_date, recipient, coalesce(t.n, 0) AS tracked, coalesce(l.n, 0) AS logged
FROM in_tracking t FULL JOIN in_logs l USING (id, email_type, send_date, recipient)
WHERE id <> '' AND send_date IS NOT NULL AND tracked <> logged
