-- The sellers that approx_breaching_sellers counts.
SELECT market, date_kpi, coalesce(list(seller_id) FILTER (defective_breach OR appearance_breach), []) AS sellers
FROM {{monday_flags}}
GROUP BY market, date_kpi
