SELECT market, date_kpi, metric, (row_number() OVER (week ORDER BY issues DESC, seller_id))::INT AS place,
       seller_id, issues, delivered, issues / sum(issues) OVER week AS issue_share
FROM {{by_metric: {{monday_flags}}}}
WHERE issues > 0
WINDOW week AS (PARTITION BY market, date_kpi, metric)
QUALIFY place <= 20
