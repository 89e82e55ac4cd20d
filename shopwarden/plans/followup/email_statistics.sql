SELECT count(*) AS total_emails, count(*) FILTER (opened = 'Yes') AS opened_emails,
       {{open_rate_text: true}} AS open_rate,
       coalesce(sum(view_count) FILTER (opened = 'Yes'), 0)::BIGINT AS total_views,
       if(opened_emails = 0, '0', {{two_decimals: total_views / greatest(opened_emails, 1)}}) AS average_views,
       count(*) FILTER (step = 1) AS first_warnings,
       count(*) FILTER (step = 1 AND opened = 'Yes') AS first_warnings_opened,
       {{open_rate_text: step = 1}} AS first_warning_open_rate,
       count(*) FILTER (step = 2) AS last_warnings,
       count(*) FILTER (step = 2 AND opened = 'Yes') AS last_warnings_opened,
       {{open_rate_text: step = 2}} AS last_warning_open_rate,
       count(*) FILTER (step = 3) AS suspensions,
       count(*) FILTER (step = 3 AND opened = 'Yes') AS suspensions_opened,
       {{open_rate_text: step = 3}} AS suspension_open_rate,
       count(*) FILTER (recent) AS last_week_emails,
       count(*) FILTER (recent AND opened = 'Yes') AS last_week_opened,
       {{open_rate_text: recent}} AS last_week_open_rate
FROM (
    SELECT *, {{severity: email_type}} AS step, sent_at > TIMESTAMPTZ '2025-09-08 00:00:00+00' AS recent
    FROM email_tracking
)
