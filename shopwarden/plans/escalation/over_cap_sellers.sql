SELECT seller_id, defective_streak, appearance_streak, delivered,
       lag(date_kpi, greatest(longest_streak - 6, 0)) OVER (PARTITION BY seller_id ORDER BY date_kpi) AS hidden_since,
       nullif({{notice_due: [least(defective_streak, appearance_streak)]}}, 'No Action') AS suppressed_action
FROM {{home_streaks}}
QUALIFY date_kpi = DATE '2025-09-01' AND longest_streak > 5
