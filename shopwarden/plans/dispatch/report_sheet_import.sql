SELECT *, defective_30d_label <> '' AS has_defective_issue, appearance_issue_label <> '' AS has_appearance_issue,
       {{percent: defective_rate_30d}} AS defective_pct, {{percent: appearance_issue_rate_30d}} AS appearance_pct
FROM (
    SELECT * REPLACE (
        if(
            len(date_kpi) = 10 AND try_cast(date_kpi AS DATE)::VARCHAR = date_kpi,
            try_cast(date_kpi AS DATE), DATE '2025-09-15'
        ) AS date_kpi,
        {{plain_decimal: defective_rate_30d}} AS defective_rate_30d,
        {{plain_integer: nb_defective_30d}} AS nb_defective_30d,
        {{plain_integer: consecutive_defective_weeks}} AS consecutive_defective_weeks,
        {{plain_decimal: appearance_issue_rate_30d}} AS appearance_issue_rate_30d,
        {{plain_integer: nb_appearance_issue_30d}} AS nb_appearance_issue_30d,
        {{plain_integer: consecutive_appearance_weeks}} AS consecutive_appearance_weeks,
        if(defective_email_action = '', 'No Action', defective_email_action) AS defective_email_action,
        if(appearance_email_action = '', 'No Action', appearance_email_action) AS appearance_email_action,
        if(final_email_action = '', 'No Action', final_email_action) AS final_email_action
    )
    FROM {{sheet_cells}}
)
