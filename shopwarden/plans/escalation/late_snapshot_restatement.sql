-- Every Monday is decided from scratch with the rows that had been loaded by then.
WITH now AS {{home_streaks}},
snapshots AS (
    SELECT * REPLACE ({{trimmed: seller_id}} AS seller_id)
    FROM quality_history
    WHERE market = 'JP' AND isodow(date_kpi) = 1 AND date_kpi >= DATE '2025-03-10'
), sums AS (
    SELECT n.seller_id, n.date_kpi, s.date_kpi AS week,
           sum(coalesce(nb_defective_issue, 0)) AS defective, sum(coalesce(nb_appearance_issue, 0)) AS appearance,
           sum(coalesce(nb_orderline_delivered_30d, 0)) AS delivered
    FROM now n
    JOIN snapshots s ON s.seller_id = n.seller_id AND s.date_kpi <= n.date_kpi
                    AND epoch_us(s.loaded_at) <= epoch_us(n.date_kpi::TIMESTAMP)
    GROUP BY 1, 2, 3
), patterns AS (
    SELECT seller_id, date_kpi,
           string_agg(if(defective >= 2 AND {{issue_rate: defective}} > 0.03, 'X', '.'), '' ORDER BY week) AS d,
           string_agg(if(appearance >= 2 AND {{issue_rate: appearance}} > 0.0075, 'X', '.'), '' ORDER BY week) AS a
    FROM sums
    GROUP BY seller_id, date_kpi
    HAVING max(week) = date_kpi
)
SELECT date_kpi, seller_id,
       {{notice_due: [len(d) - len(rtrim(d, 'X')), len(a) - len(rtrim(a, 'X'))]}} AS action_then,
       final_action AS action_now
FROM now LEFT JOIN patterns USING (seller_id, date_kpi)
WHERE action_then <> action_now
