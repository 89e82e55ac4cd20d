-- The sheet's full data rows with their cells named.
SELECT row_no, c[1] AS date_kpi, c[2] AS time_period, c[3] AS seller_id, c[4] AS seller_name,
       c[5] AS seller_owner_name, c[6] AS seller_tiering, c[7] AS type_of_activity,
       c[8] AS defective_rate_30d, c[9] AS nb_defective_30d, c[10] AS consecutive_defective_weeks,
       c[11] AS defective_30d_label, c[12] AS defective_email_action,
       c[13] AS appearance_issue_rate_30d, c[14] AS nb_appearance_issue_30d, c[15] AS consecutive_appearance_weeks,
       c[16] AS appearance_issue_label, c[17] AS appearance_email_action,
       c[18] AS week_number, c[19] AS final_email_action, c[20] AS email
FROM (SELECT row_no, [coalesce(cell, '') FOR cell IN cells] AS c FROM report_sheet)
WHERE row_no <> 1 AND len(c) >= 20
