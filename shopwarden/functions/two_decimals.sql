-- The exact value of a double with two decimals. Ties, the odd eighths, go away from zero.
printf('%.2f', CASE WHEN abs($1) * 8 % 2 = 1 THEN nextafter($1, ($1) * 2) WHEN $1 = 0 THEN 0 ELSE $1 END)
