-- Counts, rates (0 when undefined) and breaches per market, seller and date.
WITH sums AS (
    SELECT market, {{trimmed: seller_id}} AS seller_id, date_kpi,
           sum(coalesce(nb_defective_issue, 0))::BIGINT AS defective,
           sum(coalesce(nb_appearance_issue, 0))::BIGINT AS appearance,
           sum(coalesce(nb_orderline_delivered_30d, 0))::BIGINT AS delivered
    FROM quality_history
    WHERE market IS NOT NULL AND seller_id IS NOT NULL AND date_kpi IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
       coalesce({{issue_rate: defective}}, 0) AS defective_rate,
       coalesce({{issue_rate: appearance}}, 0) AS appearance_rate,
       defective >= 2 AND defective_rate > 0.03 AS defective_breach,
       appearance >= 2 AND appearance_rate > 0.0075 AS appearance_breach
FROM sums
