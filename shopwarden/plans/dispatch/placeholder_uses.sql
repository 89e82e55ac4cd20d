-- The placeholders of all templates and of a draft HTML body, which may be null.
WITH parts AS (
    SELECT template_name, false AS is_draft, email_type, issue_variant, part, text
    FROM (UNPIVOT notice_templates ON subject, text_body, html_body INTO NAME part VALUE text)
    UNION ALL SELECT 'draft', true, NULL, NULL, 'html_body', $1
), uses AS (
    SELECT *, count(*) AS occurrences
    FROM (SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '\{(\w+)\}', 1)) AS placeholder FROM parts)
    GROUP BY ALL
), messages AS (
    SELECT * FROM {{sheet_messages}}
), cells AS (
    UNPIVOT messages ON COLUMNS(* EXCLUDE (row_no, email_type, issue_variant)) INTO NAME name VALUE cell
)
SELECT template_name, is_draft, part, placeholder, occurrences,
       placeholder IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_no) FROM {{sheet_cells}}))
       OR placeholder IN ('longest_streak', 'suspension_date', 'appeal_deadline')
       OR regexp_full_match(placeholder, '(defective|appearance)_(pct|label|class|weeks|limit|critical)')
       OR regexp_full_match(placeholder, 'has_(defective|appearance)_issue') AS known,
       (SELECT count(*) FROM messages m
        WHERE u.is_draft OR m.email_type = u.email_type AND m.issue_variant = u.issue_variant) AS messages,
       (SELECT count(*) FROM cells c
        WHERE (u.is_draft OR c.email_type = u.email_type AND c.issue_variant = u.issue_variant)
          AND c.name = u.placeholder AND c.cell = '') AS blank_messages
FROM uses u
