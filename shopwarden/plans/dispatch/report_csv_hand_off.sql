SELECT * EXCLUDE (row_no) FROM {{sheet_cells}}
