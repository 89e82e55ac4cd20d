WITH series AS (
    SELECT *, if(metric = 'defective', defective_run, appearance_run) AS clean_before
    FROM {{by_metric: {{home_streaks}}}}
)
SELECT b.seller_id, b.metric, min(b.date_kpi) AS first_monday, max(b.date_kpi) AS last_monday, count(*) AS weeks,
       max(b.rate) AS peak_rate, b.clean_before, c.date_kpi AS recovered_on
FROM series b
LEFT JOIN (SELECT * FROM series WHERE NOT breach) c
       ON c.seller_id = b.seller_id AND c.metric = b.metric AND c.clean_before = b.clean_before + 1
WHERE b.breach
GROUP BY b.seller_id, b.metric, b.clean_before, c.date_kpi
