SELECT market, date_kpi, count(*) AS n_rows, count(DISTINCT {{trimmed: seller_id}}) AS n_sellers,
       sum(coalesce(nb_defective_issue, 0))::BIGINT AS defective,
       sum(coalesce(nb_appearance_issue, 0))::BIGINT AS appearance,
       sum(coalesce(nb_orderline_delivered_30d, 0))::BIGINT AS delivered
FROM quality_history
WHERE date_kpi IS NOT NULL AND market <> '' AND seller_id IS NOT NULL
GROUP BY market, date_kpi
