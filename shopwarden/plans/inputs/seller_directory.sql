SELECT seller_id, market, seller_name, seller_owner_name, seller_tiering, type_of_activity,
       count(*) OVER seller AS source_rows,
       count(DISTINCT [seller_name, seller_owner_name, seller_tiering, type_of_activity]) OVER seller AS versions
FROM (SELECT * REPLACE ({{trimmed: seller_id}} AS seller_id) FROM sellers)
WHERE seller_id IS NOT NULL AND market IS NOT NULL
WINDOW seller AS (PARTITION BY seller_id, market)
QUALIFY row_number() OVER (
    PARTITION BY seller_id, market
    ORDER BY seller_name NULLS LAST, seller_owner_name NULLS LAST, seller_tiering NULLS LAST, type_of_activity NULLS LAST
) = 1
