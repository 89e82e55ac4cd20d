WITH episodes AS (
    SELECT seller_tiering, metric, weeks AS length, recovered_on IS NOT NULL AS ended
    FROM {{breach_episodes}} e LEFT JOIN (FROM {{seller_directory}} WHERE market = 'JP') d USING (seller_id)
), steps AS (
    SELECT seller_tiering, metric, unnest(range(1, max(length) + 1)) AS weeks FROM episodes GROUP BY 1, 2
), counts AS (
    SELECT s.*, count(*) FILTER (length > weeks OR (length = weeks AND ended)) AS at_risk,
           count(*) FILTER (length = weeks AND ended) AS recovered
    FROM steps s JOIN episodes e ON e.seller_tiering IS NOT DISTINCT FROM s.seller_tiering AND e.metric = s.metric
    GROUP BY ALL
)
SELECT *, product(1 - recovered / greatest(at_risk, 1))
              OVER (PARTITION BY seller_tiering, metric ORDER BY weeks) AS still_breaching
FROM counts
