WITH RECURSIVE links AS MATERIALIZED {{seller_links}},
reach AS (
    SELECT seller_id, other FROM links
    UNION
    SELECT r.seller_id, l.other FROM reach r JOIN links l ON l.seller_id = r.other
)
SELECT seller_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY seller_id
