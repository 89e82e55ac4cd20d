-- The rows of defective_rate_forecast without its prediction.
SELECT seller_id, max(defective_rate) FILTER (date_kpi = DATE '2025-09-01') AS rate_now,
       max(defective_rate) FILTER (date_kpi = DATE '2025-09-08' AND delivered >= 100) AS rate_next
FROM {{home_streaks}}
GROUP BY seller_id
HAVING rate_now IS NOT NULL
