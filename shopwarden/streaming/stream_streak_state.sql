SELECT seller_id, date_kpi AS last_monday, defective_streak, appearance_streak, final_action
FROM {{home_streaks}}
QUALIFY date_kpi = max(date_kpi) OVER (PARTITION BY seller_id)
