WITH sums AS (
    SELECT date_kpi, (3 - bit_count(grouping(market, seller_tiering, type_of_activity)))::INT AS depth,
           market, seller_tiering, type_of_activity, count(*) AS seller_markets,
           sum(delivered)::BIGINT AS delivered, sum(defective) AS defective, sum(appearance) AS appearance
    FROM {{monday_flags}} f LEFT JOIN {{seller_directory}} d USING (seller_id, market)
    GROUP BY date_kpi, ROLLUP (market, seller_tiering, type_of_activity)
)
SELECT * EXCLUDE (defective, appearance),
       {{issue_rate: defective}} AS defective_rate, {{issue_rate: appearance}} AS appearance_rate
FROM sums
