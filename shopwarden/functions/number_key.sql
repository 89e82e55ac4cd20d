-- A plain decimal in its shortest form; other text as it is; null for empty text.
CASE WHEN regexp_full_match($1, '[0-9]+(\.[0-9]+)?')
     THEN coalesce(nullif(ltrim(split_part($1, '.', 1), '0'), ''), '0')
          || rtrim(rtrim('.' || split_part($1, '.', 2), '0'), '.')
     ELSE nullif($1, '') END
