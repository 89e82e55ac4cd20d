WITH suspended AS (
    SELECT {{trimmed: seller_id}} AS id, max(sent_at) + INTERVAL 48 HOUR AS suspended_at
    FROM suspension_log WHERE sent_at <= TIMESTAMPTZ '2025-09-15 00:00:00+00' AND id <> '' GROUP BY id
), weeks AS (
    SELECT *, coalesce({{issue_rate: defective}}, 0) AS defective_rate,
           coalesce({{issue_rate: appearance}}, 0) AS appearance_rate
    FROM (
        SELECT {{shown_id: seller_id}} AS id, date_kpi,
               sum(defective) AS defective, sum(appearance) AS appearance, sum(delivered) AS delivered
        FROM {{daily_flags}} WHERE market = 'JP' AND isodow(date_kpi) = 1 AND date_kpi <= DATE '2025-09-15'
        GROUP BY 1, 2
    )
)
SELECT s.id AS seller_id, suspended_at, suspended_at + INTERVAL 720 HOUR AS earliest_return_at,
       date_kpi AS review_date, defective_rate, appearance_rate,
       CASE WHEN earliest_return_at > TIMESTAMPTZ '2025-09-15 00:00:00+00' THEN 'too_soon'
            WHEN coalesce(delivered, 0) <= 0 THEN 'no_evidence'
            WHEN defective >= 2 AND defective_rate > 0.03 OR appearance >= 2 AND appearance_rate > 0.0075
            THEN 'still_breaching'
            ELSE 'eligible' END AS verdict
FROM suspended s LEFT JOIN weeks w ON w.id = s.id AND date_kpi > {{tokyo: suspended_at}}::DATE
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY date_kpi DESC) = 1
