SELECT tracking_id, opened, opened_at, view_count
FROM {{open_tracking_merge}}
WHERE tracking_id IN (SELECT tracking_id FROM {{counted_opens}} WHERE hits > 0)
