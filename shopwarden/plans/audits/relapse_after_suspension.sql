WITH streaks AS {{home_streaks}},
suspended AS (
    SELECT seller_id, min(date_kpi) AS first_suspension, count(*) AS suspensions
    FROM streaks WHERE final_action = 'Send Suspension Notice' GROUP BY seller_id
)
SELECT seller_id, first_suspension, min(date_kpi) AS first_relapse, count(*) AS relapses, suspensions
FROM streaks JOIN suspended USING (seller_id)
WHERE final_action = 'Send First Warning' AND date_kpi > first_suspension
GROUP BY seller_id, first_suspension, suspensions
