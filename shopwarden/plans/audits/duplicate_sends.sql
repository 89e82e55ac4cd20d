SELECT tracking_id, id AS seller_id, email_type, send_week, first_value(tracking_id) OVER notice AS original_id,
       (epoch_us(sent_at) - first_value(epoch_us(sent_at)) OVER notice) // 1000000 AS seconds_after
FROM (SELECT *, {{trimmed: seller_id}} AS id, {{tokyo_week: sent_at}} AS send_week FROM email_tracking)
WHERE email IS NOT NULL AND email_type IS NOT NULL AND sent_at IS NOT NULL AND id <> ''
WINDOW notice AS (PARTITION BY id, send_week, email_type, email ORDER BY sent_at, tracking_id)
QUALIFY row_number() OVER notice > 1
