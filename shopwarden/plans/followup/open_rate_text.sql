-- The open rate among the tracking rows that meet a condition.
if(count(*) FILTER ($1) = 0, '0%', {{percent: count(*) FILTER ($1 AND opened = 'Yes') / greatest(count(*) FILTER ($1), 1)}})
