-- A fraction as a percentage; null and non-finite values are 0.
{{two_decimals: CASE WHEN isfinite(($1) * 100) THEN ($1) * 100 ELSE 0 END}} || '%'
