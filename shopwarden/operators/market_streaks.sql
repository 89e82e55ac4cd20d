-- Streaks as the number of breaches since the latest clean Monday, and the action they call for.
WITH runs AS (
    SELECT *,
           count(*) FILTER (NOT defective_breach) OVER so_far AS defective_run,
           count(*) FILTER (NOT appearance_breach) OVER so_far AS appearance_run
    FROM {{monday_flags}}
    WINDOW so_far AS (PARTITION BY market, seller_id ORDER BY date_kpi)
), streaks AS (
    SELECT *,
           count(*) FILTER (defective_breach)
               OVER (PARTITION BY market, seller_id, defective_run ORDER BY date_kpi) AS defective_streak,
           count(*) FILTER (appearance_breach)
               OVER (PARTITION BY market, seller_id, appearance_run ORDER BY date_kpi) AS appearance_streak
    FROM runs
)
SELECT *,
       greatest(defective_streak, appearance_streak) AS longest_streak,
       {{notice_due: [defective_streak, appearance_streak]}} AS final_action
FROM streaks
