SELECT seller_owner_name, count(*) AS sellers,
       count(*) FILTER (longest_streak > 0) AS breaching,
       count(*) FILTER (longest_streak > 5) AS over_cap,
       count(*) FILTER (final_action = 'Send First Warning') AS first_warnings,
       count(*) FILTER (final_action = 'Send Last Warning') AS last_warnings,
       count(*) FILTER (final_action = 'Send Suspension Notice') AS suspensions
FROM {{home_streaks}} s LEFT JOIN {{seller_directory}} d USING (seller_id, market)
WHERE date_kpi = DATE '2025-09-01'
GROUP BY seller_owner_name
