-- Twelve steps of value iteration over the observed moves.
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, if(longest_streak >= 5, 'suspended', concat(defective_streak, '/', appearance_streak)) AS state
    FROM {{home_streaks}} WHERE date_kpi <= DATE '2025-09-01'
), seen AS (
    SELECT state, next, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
    FROM (SELECT state, lead(state) OVER (PARTITION BY seller_id ORDER BY date_kpi) AS next FROM series)
    WHERE next IS NOT NULL AND state <> 'suspended'
    GROUP BY state, next
), moves AS MATERIALIZED (
    FROM seen UNION ALL SELECT 'suspended', 'suspended', 1
), odds AS (
    SELECT 0 AS steps, 'suspended' AS state, 1::DOUBLE AS chance
    UNION ALL
    SELECT steps + 1, m.state, sum(share * chance)
    FROM odds o JOIN moves m ON m.next = o.state WHERE steps < 12 GROUP BY steps, m.state
)
SELECT seller_id, defective_streak, appearance_streak, coalesce(chance, 0) AS suspension_odds
FROM series LEFT JOIN (FROM odds WHERE steps = 12) USING (state)
WHERE date_kpi = DATE '2025-09-01' AND longest_streak < 5
