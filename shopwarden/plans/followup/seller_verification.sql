SELECT seller_id, count(choice_no) > 0 AS seller_exists,
       coalesce(list(email_type ORDER BY choice_no) FILTER (choice_no > 0), []) AS email_types,
       coalesce(list(sent_date ORDER BY choice_no) FILTER (choice_no > 0), []) AS sent_dates
FROM (SELECT DISTINCT {{trimmed: seller_id}} AS seller_id FROM manual_updates)
LEFT JOIN {{seller_notice_choices}} USING (seller_id)
WHERE seller_id <> ''
GROUP BY seller_id
