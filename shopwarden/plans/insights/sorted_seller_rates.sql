-- All the rates whose quantiles approx_rate_quantiles estimates.
SELECT market, date_kpi, metric, list(rate ORDER BY rate) AS rates
FROM {{by_metric: {{monday_flags}}}}
WHERE delivered > 0
GROUP BY market, date_kpi, metric
