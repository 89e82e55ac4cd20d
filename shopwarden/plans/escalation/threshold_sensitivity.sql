WITH policies AS (
    SELECT min_issues, defective_limit::DECIMAL(5, 4) AS defective_limit,
           appearance_limit::DECIMAL(5, 4) AS appearance_limit
    FROM (VALUES (2), (5)) m(min_issues),
         (VALUES (0.02), (0.03), (0.04)) d(defective_limit),
         (VALUES (0.005), (0.0075), (0.01)) a(appearance_limit)
), patterns AS (
    SELECT p.*, seller_id,
           string_agg(if(defective >= min_issues AND defective_rate > defective_limit, 'X', '.'), '') OVER w AS d,
           string_agg(if(appearance >= min_issues AND appearance_rate > appearance_limit, 'X', '.'), '') OVER w AS a
    FROM policies p LEFT JOIN {{monday_flags}} f ON market = 'JP'
    WINDOW w AS (PARTITION BY min_issues, defective_limit, appearance_limit, seller_id ORDER BY date_kpi)
)
SELECT min_issues, defective_limit, appearance_limit,
       count(*) FILTER (action = 'Send First Warning') AS first_warnings,
       count(*) FILTER (action = 'Send Last Warning') AS last_warnings,
       count(*) FILTER (action = 'Send Suspension Notice') AS suspensions,
       count(DISTINCT seller_id) FILTER (action = 'Send Suspension Notice') AS suspended_sellers
FROM (SELECT *, {{notice_due: [len(d) - len(rtrim(d, 'X')), len(a) - len(rtrim(a, 'X'))]}} AS action FROM patterns)
GROUP BY min_issues, defective_limit, appearance_limit
