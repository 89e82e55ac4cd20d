SELECT * FROM {{history_partitioned_load}} WHERE date_kpi = DATE '2025-09-01'
