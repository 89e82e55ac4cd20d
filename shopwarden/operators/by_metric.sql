-- A table of flags with one row per metric.
WITH flags AS (SELECT * FROM $1)
SELECT *, 'defective' AS metric, defective AS issues, defective_rate AS rate, defective_breach AS breach FROM flags
UNION ALL
SELECT *, 'appearance', appearance, appearance_rate, appearance_breach FROM flags
