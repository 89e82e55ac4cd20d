-- The rows of suspension_risk_model without its prediction.
SELECT *
FROM (
    SELECT seller_id, max(longest_streak) FILTER (date_kpi = DATE '2025-08-11') AS longest_streak,
           bool_or(
               5 IN (defective_streak, appearance_streak) AND date_kpi BETWEEN DATE '2025-08-12' AND DATE '2025-09-08'
           ) AS reached_five
    FROM {{home_streaks}}
    GROUP BY seller_id
)
WHERE longest_streak BETWEEN 1 AND 3
