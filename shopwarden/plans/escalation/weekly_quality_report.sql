WITH series AS (
    SELECT *, bool_or(defective_breach) OVER so_far AS ever_defective,
           bool_or(appearance_breach) OVER so_far AS ever_appearance
    FROM {{home_streaks}}
    WINDOW so_far AS (PARTITION BY seller_id ORDER BY date_kpi)
)
SELECT date_kpi, '2025-08-25 to 2025-08-31' AS time_period, {{shown_id: s.seller_id}} AS seller_id,
       seller_name, seller_owner_name, seller_tiering, type_of_activity,
       defective_rate AS defective_rate_30d, defective AS nb_defective_30d,
       defective_streak AS consecutive_defective_weeks,
       CASE WHEN defective_breach THEN if(defective_rate > 0.04, 'Critical', 'Alerting')
            ELSE if(ever_defective, 'Historical', '') END AS defective_30d_label,
       {{notice_due: [defective_streak]}} AS defective_email_action,
       appearance_rate AS appearance_issue_rate_30d, appearance AS nb_appearance_issue_30d,
       appearance_streak AS consecutive_appearance_weeks,
       CASE WHEN appearance_breach THEN if(appearance_rate > 0.01, 'Critical', 'Alerting')
            ELSE if(ever_appearance, 'Historical', '') END AS appearance_issue_label,
       {{notice_due: [appearance_streak]}} AS appearance_email_action,
       'Week 26' AS week_number, final_action AS final_email_action, email
FROM series s
LEFT JOIN {{seller_directory}} d USING (seller_id, market)
LEFT JOIN contacts c ON {{trimmed: c.seller_id}} = s.seller_id
WHERE date_kpi = DATE '2025-09-01' AND longest_streak BETWEEN 1 AND 5
