SELECT date_kpi, seller_id, (date_kpi - DATE '2025-03-10') // 7 + 1 AS week_no,
       defective_streak, appearance_streak, final_action
FROM {{home_streaks}}
WHERE longest_streak BETWEEN 1 AND 5
