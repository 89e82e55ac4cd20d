SELECT request_id, ts,
       CASE WHEN action = 'updateResponse' THEN if(seller_id IS NULL OR email_type IS NULL, 'invalid', action)
            WHEN action = 'open' AND tracking_id IS NOT NULL OR action = 'viewHistory' AND seller_id IS NOT NULL
                THEN action
            ELSE 'unrecognised' END AS kind,
       if(kind = 'open', tracking_id, NULL) AS tracking_id,
       if(kind IN ('updateResponse', 'viewHistory'), seller_id, NULL) AS seller_id,
       if(kind = 'updateResponse', email_type, NULL) AS email_type,
       if(kind = 'updateResponse', status, NULL) AS status,
       if(kind = 'updateResponse', notes, NULL) AS notes
FROM {{request_parameters}}
