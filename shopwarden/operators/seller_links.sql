-- Every pair of sellers that share a valid address, ignoring ASCII case, and every seller with itself.
WITH addresses AS (
    SELECT DISTINCT seller_id,
           translate(recipient, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM {{recipient_validation}} WHERE is_valid AND seller_id IS NOT NULL
)
SELECT a.seller_id, b.seller_id AS other FROM addresses a JOIN addresses b USING (address)
UNION
SELECT {{trimmed: seller_id}}, {{trimmed: seller_id}} FROM contacts WHERE seller_id IS NOT NULL
