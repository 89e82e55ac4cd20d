SELECT seller_id,
       row_number() OVER (
           ORDER BY {{severity: final_action}} DESC NULLS LAST, metrics_breaching DESC, longest_streak DESC,
                    defective_rate DESC, appearance_rate DESC, seller_id
       ) AS priority,
       final_action, metrics_breaching, longest_streak, defective_rate, appearance_rate
FROM (SELECT *, defective_breach::INT + appearance_breach::INT AS metrics_breaching FROM {{home_streaks}})
WHERE date_kpi = DATE '2025-09-01' AND longest_streak BETWEEN 1 AND 5
