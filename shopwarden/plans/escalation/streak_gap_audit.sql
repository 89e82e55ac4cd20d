-- A strict run is a set of breaching Mondays whose dates rise in step with their count.
WITH counted AS (
    SELECT *, date_kpi - 7 * (row_number() OVER (PARTITION BY seller_id, metric, breach ORDER BY date_kpi))::INT AS run
    FROM {{by_metric: {{home_streaks}}}}
), strict AS (
    SELECT *, count(*) FILTER (breach) OVER (PARTITION BY seller_id, metric, breach, run ORDER BY date_kpi) AS streak
    FROM counted
)
SELECT seller_id, date_kpi, final_action AS action_lenient, {{notice_due: list(streak)}} AS action_strict
FROM strict
GROUP BY seller_id, date_kpi, final_action
HAVING action_strict <> final_action
