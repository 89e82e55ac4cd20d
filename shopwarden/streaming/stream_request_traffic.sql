SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (kind = 'open') AS opens, count(*) FILTER (kind = 'updateResponse') AS updates,
       count(*) FILTER (kind = 'invalid') AS invalid, count(*) FILTER (kind = 'viewHistory') AS lookups,
       count(*) FILTER (kind = 'unrecognised') AS unrecognised
FROM {{stream_request_routing}}
GROUP BY 1
