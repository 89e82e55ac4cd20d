-- The rows of next_week_breach_model without its prediction.
SELECT seller_id, bool_or(longest_streak > 0) FILTER (date_kpi = DATE '2025-09-01') AS breaching_now,
       bool_or(longest_streak > 0) FILTER (date_kpi = DATE '2025-09-08') AS breached_next
FROM {{home_streaks}}
GROUP BY seller_id
HAVING breaching_now IS NOT NULL
