-- A cell's value if it is a plain ASCII integer that fits 64 bits, else 0.
coalesce(CASE WHEN regexp_full_match($1, '-?[0-9]+') THEN try_cast($1 AS BIGINT) END, 0)
