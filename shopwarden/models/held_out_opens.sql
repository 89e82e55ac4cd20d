-- The rows of open_propensity_model without its prediction.
SELECT tracking_id, opened IS NOT DISTINCT FROM 'Yes' AS was_opened
FROM email_tracking
WHERE sent_at >= TIMESTAMPTZ '2025-08-11 00:00:00+00'
