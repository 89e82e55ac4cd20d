SELECT tracking_id, email, seller_id, email_type, sent_at,
       if(hits > 0 AND opened = 'No', first_hit, opened_at) AS opened_at,
       if(hits > 0 AND opened = 'No', 'Yes', opened) AS opened,
       CASE WHEN hits = 0 THEN view_count WHEN t.opened = 'No' THEN hits
            ELSE coalesce(view_count, 0) + hits END AS view_count
FROM {{counted_opens}} t
