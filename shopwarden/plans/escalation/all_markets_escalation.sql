SELECT market, seller_id, defective_rate, appearance_rate, defective_streak, appearance_streak, final_action
FROM {{market_streaks}}
WHERE date_kpi = DATE '2025-09-01' AND longest_streak BETWEEN 1 AND 5
