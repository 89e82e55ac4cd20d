-- A table with one row per trimmed piece of its `email` column.
SELECT * EXCLUDE (piece), {{trimmed: piece}} AS recipient, {{is_address: recipient}} AS is_valid
FROM (
    SELECT *, unnest(string_split(email, ',')) AS piece,
           (generate_subscripts(string_split(email, ','), 1) - 1)::INT AS recipient_pos
    FROM $1
)
