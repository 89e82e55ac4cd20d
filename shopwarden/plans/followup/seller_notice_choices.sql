SELECT e.id AS seller_id, row_number() OVER (PARTITION BY e.id ORDER BY {{severity: email_type}}, log_row) AS choice_no,
       email_type, log_row, coalesce({{tokyo_text: sent_at}}, 'Unknown date') AS sent_date
FROM (SELECT DISTINCT {{trimmed: seller_id}} AS id FROM manual_updates) e
JOIN {{all_logs}} l ON l.key = {{number_key: e.id}}
