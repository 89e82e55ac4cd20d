-- Requests with their parameters as columns; empty ones are null.
SELECT request_id, ts, params['action'] AS action,
       nullif(params['id'], '') AS tracking_id, nullif(params['sellerId'], '') AS seller_id,
       nullif(params['emailType'], '') AS email_type,
       coalesce(nullif(params['status'], ''), 'Resolved') AS status,
       coalesce(nullif(params['notes'], ''), 'Updated via direct action on ' || {{tokyo_text: ts}}) AS notes,
       nullif({{trimmed: params['sellerId']}}, '') AS id, {{number_key: id}} AS key
FROM web_requests
