WITH dates AS (
    SELECT date_kpi AS run_date, date_kpi + (1 - dayofweek(date_kpi))::INT AS report_monday,
           count(DISTINCT {{trimmed: seller_id}}) AS sellers
    FROM quality_history
    WHERE market = 'JP' AND date_kpi IS NOT NULL
    GROUP BY date_kpi
)
SELECT d.run_date, d.report_monday, concat(d.report_monday - 7, ' to ', d.report_monday - 1) AS time_period,
       concat('Week ', (d.report_monday - DATE '2025-03-10') // 7 + 1) AS week_number,
       d.sellers AS sellers_on_date, coalesce(m.sellers, 0) AS sellers_on_monday
FROM dates d LEFT JOIN dates m ON m.run_date = d.report_monday
