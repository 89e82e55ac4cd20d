SELECT email_type, log_row,
       sent_at + to_hours(24 * CASE email_type WHEN 'Send First Warning' THEN working_days[5]
                                               WHEN 'Send Last Warning' THEN working_days[2] ELSE 1 END) AS due_at,
       CASE WHEN due_at IS NULL THEN 'unknown'
            WHEN response_received IS DISTINCT FROM 'Yes'
                THEN if(due_at < TIMESTAMPTZ '2025-09-15 00:00:00+00', 'overdue', 'waiting')
            WHEN responded_at IS NULL THEN 'unknown'
            ELSE if(responded_at > due_at, 'late', 'on_time') END AS verdict
FROM (
    SELECT *, [n FOR n IN range(1, 10) IF isodow({{tokyo: sent_at}}::DATE + n::INT) <= 5] AS working_days
    FROM {{all_logs}}
)
