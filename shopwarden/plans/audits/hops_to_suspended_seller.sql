WITH RECURSIVE links AS MATERIALIZED {{seller_links}},
reached(seller_id, hops, nearest_suspended) USING KEY (seller_id) AS (
    SELECT DISTINCT seller_id, 0, seller_id FROM links
    WHERE {{shown_id: seller_id}} IN (
        SELECT nullif({{trimmed: seller_id}}, '') FROM suspension_log
        WHERE sent_at >= TIMESTAMPTZ '2025-08-16 00:00:00+00'
    )
    UNION ALL
    SELECT l.other, r.hops + 1, min(r.nearest_suspended)
    FROM reached r JOIN links l USING (seller_id)
    WHERE l.other NOT IN (SELECT seller_id FROM recurring.reached)
    GROUP BY l.other, r.hops
)
SELECT * FROM reached
