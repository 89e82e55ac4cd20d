-- The tracked Mondays of every market.
SELECT * FROM {{daily_flags}} WHERE isodow(date_kpi) = 1 AND date_kpi >= DATE '2025-03-10'
