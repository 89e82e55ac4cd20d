WITH days AS (
    SELECT * FROM {{by_metric: {{daily_flags}}}} WHERE market = 'JP' AND date_kpi >= DATE '2025-03-10'
)
SELECT d.seller_id, date_trunc('week', d.date_kpi)::DATE AS week_monday, d.metric,
       if(m.date_kpi IS NULL, 'missing', 'clean') AS monday_state,
       count(*) AS breach_days, min(d.date_kpi) AS first_breach, max(d.rate) AS peak_rate
FROM days d
LEFT JOIN days m
       ON m.seller_id = d.seller_id AND m.metric = d.metric AND m.date_kpi = date_trunc('week', d.date_kpi)::DATE
WHERE d.breach AND m.breach IS NOT TRUE
GROUP BY 1, 2, 3, 4
