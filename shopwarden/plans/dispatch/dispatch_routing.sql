WITH counted AS (
    SELECT row_no, count(*) FILTER (is_valid) AS valid FROM {{address_pieces: {{sheet_cells}}}} GROUP BY row_no
), judged AS (
    SELECT row_no, final_email_action, valid,
           CASE WHEN email IS NULL THEN 'short_row'
                WHEN email = '' THEN 'no_email'
                WHEN final_email_action IN ('', 'No Action') THEN 'no_action'
                WHEN {{severity: final_email_action}} IS NULL THEN 'unknown_action'
                WHEN valid = 0 THEN 'no_valid_address'
                ELSE 'sent' END AS finding,
           finding IN ('unknown_action', 'no_valid_address') AS is_error
    FROM report_sheet LEFT JOIN {{sheet_cells}} c USING (row_no) LEFT JOIN counted USING (row_no)
    WHERE row_no <> 1
)
SELECT row_no, if(is_error, 'error', finding) AS outcome, if(is_error, finding, NULL) AS reason,
       if(finding = 'sent', final_email_action, NULL) AS email_type, if(finding = 'sent', valid, 0) AS recipients
FROM judged
