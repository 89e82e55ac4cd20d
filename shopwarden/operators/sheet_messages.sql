-- The first sheet row of each message.
SELECT *, final_email_action AS email_type,
       CASE WHEN defective_30d_label = '' THEN if(appearance_issue_label = '', 'neither', 'appearance')
            ELSE if(appearance_issue_label = '', 'defective', 'both') END AS issue_variant
FROM {{sheet_cells}}
WHERE email <> '' AND {{severity: final_email_action}} > 0
QUALIFY row_no = min(row_no) OVER (PARTITION BY date_kpi, seller_id, final_email_action, email)
