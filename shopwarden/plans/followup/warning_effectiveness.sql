WITH weeks AS (
    SELECT *, coalesce({{issue_rate: defective}}, 0) AS d, coalesce({{issue_rate: appearance}}, 0) AS a
    FROM (
        SELECT {{shown_id: seller_id}} AS id, date_kpi,
               sum(defective) AS defective, sum(appearance) AS appearance, sum(delivered) AS delivered
        FROM {{daily_flags}} WHERE market = 'JP' GROUP BY 1, 2
    )
), pairs AS (
    SELECT b.id, b.date_kpi, b.d AS d0, l.d AS d1, b.a AS a0, l.a AS a1,
           NOT (l.defective >= 2 AND l.d > 0.03 OR l.appearance >= 2 AND l.a > 0.0075) AS clean
    FROM weeks b JOIN weeks l ON l.id = b.id AND l.date_kpi = b.date_kpi + 28
), notices AS (
    SELECT {{trimmed: seller_id}} AS id, email_type, {{tokyo_week: sent_at}} AS date_kpi,
           count(*) FILTER (opened = 'Yes') > 0 AS opened
    FROM email_tracking
    WHERE seller_id IS NOT NULL AND sent_at IS NOT NULL AND {{severity: email_type}} > 0
    GROUP BY 1, 2, 3
)
SELECT email_type, opened, count(*) AS notices, count(clean) AS followed, count(*) FILTER (clean) AS recovered,
       avg(d0) AS defective_before, avg(d1) AS defective_after, avg(a0) AS appearance_before, avg(a1) AS appearance_after
FROM notices LEFT JOIN pairs USING (id, date_kpi)
GROUP BY email_type, opened
