SELECT seller_id, metric, max(date_kpi) FILTER (breach) AS last_breach,
       coalesce(
           arg_max(if(metric = 'defective', defective_streak, appearance_streak), date_kpi) FILTER (breach), 0
       ) AS historical_streak,
       if(last_breach = DATE '2025-09-01', historical_streak, 0) AS effective_streak
FROM {{by_metric: {{home_streaks}}}}
WHERE date_kpi <= DATE '2025-09-01'
GROUP BY seller_id, metric
HAVING max(date_kpi) = DATE '2025-09-01'
