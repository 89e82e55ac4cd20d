WITH cells AS (
    SELECT row_no, seller_id, column_name, cell
    FROM (UNPIVOT {{sheet_cells}} ON COLUMNS(* EXCLUDE (row_no, seller_id)) INTO NAME column_name VALUE cell)
)
SELECT c.*,
       CASE WHEN column_name = 'date_kpi' AND cell <> '2025-09-15'
                THEN if(date_kpi::VARCHAR = cell, 'other_week', 'unreadable')
            WHEN column_name LIKE '%rate%' AND NOT regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?')
                THEN 'unreadable'
            WHEN (column_name LIKE 'nb%' OR column_name LIKE 'consecutive%')
                 AND {{plain_integer: cell}} = 0 AND NOT regexp_full_match(cell, '(-?0+)?')
                THEN 'unreadable'
            WHEN column_name = 'final_email_action'
                 AND final_email_action <> {{notice_due: [consecutive_defective_weeks, consecutive_appearance_weeks]}}
                THEN 'off_ladder'
       END AS finding
FROM cells c JOIN {{report_sheet_import}} r USING (row_no)
WHERE finding IS NOT NULL
