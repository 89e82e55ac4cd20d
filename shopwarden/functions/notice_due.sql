-- The action for a list of streaks.
CASE WHEN list_max($1) > 5 THEN 'No Action'
     WHEN list_contains($1, 5) THEN 'Send Suspension Notice'
     WHEN list_contains($1, 4) THEN 'Send Last Warning'
     WHEN list_contains($1, 1) THEN 'Send First Warning'
     ELSE 'No Action' END
