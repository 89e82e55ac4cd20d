SELECT seller_id, date_kpi, count(*) OVER (PARTITION BY seller_id ORDER BY date_kpi) AS observed_week, delivered,
       {{issue_rate: defective}} AS defective_rate, {{issue_rate: appearance}} AS appearance_rate,
       defective_breach, appearance_breach
FROM {{monday_flags}}
WHERE market = 'JP'
