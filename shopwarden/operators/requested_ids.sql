-- The different seller IDs whose history was asked for.
SELECT DISTINCT id FROM {{request_parameters}} WHERE action = 'viewHistory' AND id IS NOT NULL
