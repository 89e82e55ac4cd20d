-- The rows of seller_segments without the segment.
SELECT seller_id, avg(defective_breach::INT) AS defective_share, avg(appearance_breach::INT) AS appearance_share,
       ln(1 + greatest(avg(delivered), 0)) AS log_volume
FROM {{monday_flags}}
WHERE market = 'JP'
GROUP BY seller_id
