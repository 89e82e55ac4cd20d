SELECT seller_id, seller_name, seller_owner_name, seller_tiering, type_of_activity, defective, appearance, delivered,
       {{issue_rate: defective}} AS defective_rate, {{issue_rate: appearance}} AS appearance_rate,
       defective_breach, appearance_breach
FROM {{daily_flags}} f LEFT JOIN {{seller_directory}} d USING (seller_id, market)
WHERE market = 'JP' AND date_kpi = DATE '2025-09-01'
