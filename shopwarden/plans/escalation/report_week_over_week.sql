WITH streaks AS {{home_streaks}}
SELECT seller_id, streak_before, streak_now,
       CASE WHEN streak_now IS NULL THEN 'no_snapshot' WHEN streak_now = 0 THEN 'recovered'
            WHEN streak_now > 5 THEN 'over_cap' WHEN streak_before BETWEEN 1 AND 5 THEN 'stayed'
            ELSE 'entered' END AS movement
FROM (SELECT seller_id, longest_streak AS streak_before FROM streaks WHERE date_kpi = DATE '2025-08-25')
FULL JOIN (SELECT seller_id, longest_streak AS streak_now FROM streaks WHERE date_kpi = DATE '2025-09-01')
     USING (seller_id)
WHERE streak_before BETWEEN 1 AND 5 OR streak_now BETWEEN 1 AND 5
