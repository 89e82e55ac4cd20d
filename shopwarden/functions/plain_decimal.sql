-- A cell's value if it is a plain ASCII decimal, else 0.
CASE WHEN regexp_full_match($1, '-?[0-9]+(\.[0-9]+)?') THEN try_cast($1 AS DOUBLE) ELSE 0 END
