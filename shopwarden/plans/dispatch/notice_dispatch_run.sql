SELECT count(*) AS processed, count(email_type) AS emails_sent,
       count(*) FILTER (email_type = 'Send First Warning') AS first_warnings,
       count(*) FILTER (email_type = 'Send Last Warning') AS last_warnings,
       count(*) FILTER (email_type = 'Send Suspension Notice') AS suspensions,
       count(reason) AS errors, count(*) FILTER (outcome = 'no_email') AS skipped_no_email,
       (SELECT count(*) FROM {{sheet_messages}}) AS tracking_rows,
       (SELECT count(*) FROM {{message_recipients}}) AS outbox_rows
FROM {{dispatch_routing}}
