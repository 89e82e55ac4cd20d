SELECT count(*) AS need_action,
       count(*) FILTER (final_email_action = 'Send First Warning') AS first_warnings,
       count(*) FILTER (final_email_action = 'Send Last Warning') AS last_warnings,
       count(*) FILTER (final_email_action = 'Send Suspension Notice') AS suspensions,
       count(*) FILTER (email <> '') AS with_email, count(*) FILTER (email = '') AS missing_email,
       12 - (
           SELECT count(DISTINCT (email_type, issue_variant)) FROM notice_templates
           WHERE html_body IS NOT NULL AND {{severity: email_type}} > 0
             AND issue_variant IN ('both', 'defective', 'appearance', 'neither')
       ) AS missing_templates
FROM {{sheet_cells}}
WHERE final_email_action NOT IN ('', 'No Action')
