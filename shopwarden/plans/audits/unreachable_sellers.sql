WITH listed AS (SELECT {{trimmed: seller_id}} AS id, email FROM contacts)
SELECT seller_id,
       CASE WHEN NOT EXISTS (FROM listed WHERE id = seller_id) THEN 'no_contact'
            WHEN NOT EXISTS (FROM listed WHERE id = seller_id AND email <> '') THEN 'no_email'
            ELSE 'invalid_address' END AS reason,
       count(*) AS notices_due, max(date_kpi) AS last_due
FROM {{home_streaks}}
WHERE final_action <> 'No Action' AND NOT EXISTS (FROM {{address_pieces: listed}} WHERE id = seller_id AND is_valid)
GROUP BY seller_id
