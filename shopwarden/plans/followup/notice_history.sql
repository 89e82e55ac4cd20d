SELECT ['First Warning', 'Last Warning', 'Suspension'][{{severity: email_type}}] AS notice_type, log_row, id AS seller_id,
       row_number() OVER (
           PARTITION BY id ORDER BY sent_at DESC NULLS LAST, {{severity: email_type}}, log_row
       ) AS notice_no,
       {{percent: defective_rate}} AS defective_pct, {{percent: appearance_rate}} AS appearance_pct,
       coalesce({{tokyo_text: sent_at}}, '') AS sent_text,
       coalesce({{tokyo_text: responded_at}}, 'No response') AS response_text,
       if(resolution_status <> '', resolution_status, 'Pending') AS resolution_status,
       if(notes <> '', notes, 'No notes') AS notes
FROM {{all_logs}} JOIN {{requested_ids}} USING (id)
