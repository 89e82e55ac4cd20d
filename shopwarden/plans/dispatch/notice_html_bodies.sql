-- A template is cut into placeholders and the text between them, and each piece is looked at once.
WITH messages AS (
    SELECT row_no, email_type, issue_variant,
           {{plain_integer: consecutive_defective_weeks}} AS defective_weeks,
           {{plain_integer: consecutive_appearance_weeks}} AS appearance_weeks,
           MAP {
               '{seller_name}': seller_name, '{seller_id}': seller_id, '{time_period}': time_period,
               '{longest_streak}': greatest(defective_weeks, appearance_weeks)::VARCHAR,
               '{suspension_date}': '2025年09月17日', '{appeal_deadline}': '2025年09月20日',
               '{defective_pct}': {{percent: {{plain_decimal: defective_rate_30d}}}},
               '{defective_label}': defective_30d_label, '{defective_class}': lower(defective_30d_label),
               '{defective_weeks}': defective_weeks::VARCHAR,
               '{appearance_pct}': {{percent: {{plain_decimal: appearance_issue_rate_30d}}}},
               '{appearance_label}': appearance_issue_label, '{appearance_class}': lower(appearance_issue_label),
               '{appearance_weeks}': appearance_weeks::VARCHAR
           } AS context
    FROM {{sheet_messages}}
), chosen AS (
    SELECT *, (
        SELECT html_body FROM notice_templates t
        WHERE t.issue_variant = m.issue_variant AND t.email_type IN (m.email_type, 'Send First Warning')
          AND html_body IS NOT NULL
        ORDER BY {{severity: t.email_type}} DESC, template_name LIMIT 1
    ) AS template
    FROM messages m
)
SELECT row_no, issue_variant,
       array_to_string([
           coalesce(
               context[piece].replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                             .replace('"', '&quot;').replace('''', '&#39;'),
               piece
           )
           FOR piece IN regexp_extract_all(template, '\{\w+\}|[^{]+|\{')
       ], '') AS html_body
FROM chosen
