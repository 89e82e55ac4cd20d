SELECT email_type, log_row,
       CASE WHEN response_received IS DISTINCT FROM 'Yes' THEN 'Mark Responded'
            WHEN resolution_status IS DISTINCT FROM 'Resolved' THEN 'Mark Resolved'
            ELSE 'View History' END AS link_label,
       'https://hooks.example/exec?action=' || if(
           link_label = 'View History',
           'viewHistory&sellerId=' || seller,
           'updateResponse&sellerId=' || seller || '&emailType=' || url_encode(email_type)
               || '&status=' || if(link_label = 'Mark Resolved', 'Resolved', 'In%20Progress')
       ) AS url
FROM (
    SELECT *, url_encode(coalesce(seller_id, '')).replace('%21', '!').replace('%2A', '*').replace('%27', '''')
                                                 .replace('%28', '(').replace('%29', ')') AS seller
    FROM {{all_logs}}
)
