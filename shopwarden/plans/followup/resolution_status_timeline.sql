WITH runs AS (
    SELECT email_type, log_row, status, min(step) AS first_step, count(*) AS updates, min(ts) AS valid_from
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY email_type, log_row, status ORDER BY step) AS run
        FROM {{accepted_updates}}
    )
    GROUP BY email_type, log_row, status, run
)
SELECT email_type, log_row, row_number() OVER notice AS version, status, updates, valid_from,
       lead(valid_from) OVER notice AS valid_to
FROM runs
WINDOW notice AS (PARTITION BY email_type, log_row ORDER BY first_step)
