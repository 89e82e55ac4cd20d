SELECT seller_id, max(date_kpi) AS last_monday,
       arg_max(defective_streak, date_kpi) AS defective_streak,
       arg_max(appearance_streak, date_kpi) AS appearance_streak,
       bool_or(defective_breach) AS ever_defective, bool_or(appearance_breach) AS ever_appearance,
       count(*) AS observed_weeks
FROM {{home_streaks}}
WHERE date_kpi <= DATE '2025-09-08'
GROUP BY seller_id
