SELECT email_type, count(tracking_id) AS sent, count(*) FILTER (t.opened = 'Yes') AS opened,
       coalesce(sum(view_count) FILTER (t.opened = 'Yes'), 0)::BIGINT AS views,
       count(*) FILTER (t.opened = 'Yes') / nullif(sent, 0) AS open_rate
FROM (VALUES ('Send First Warning'), ('Send Last Warning'), ('Send Suspension Notice')) types(email_type)
LEFT JOIN email_tracking t USING (email_type)
GROUP BY email_type
