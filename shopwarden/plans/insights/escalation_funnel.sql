SELECT metric, first_monday AS cohort_monday, count(*) AS episodes,
       count(*) FILTER (weeks >= 4) AS reached_last_warning, count(*) FILTER (weeks >= 5) AS reached_suspension,
       count(*) FILTER (weeks >= 6) AS passed_cap, count(*) - count(recovered_on) AS still_open
FROM {{breach_episodes}}
GROUP BY metric, first_monday
