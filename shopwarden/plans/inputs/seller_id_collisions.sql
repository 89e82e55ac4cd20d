SELECT *, count(*) OVER (PARTITION BY ledger_key) AS sellers_sharing
FROM (
    SELECT seller_id, {{shown_id: seller_id}} AS shown_id, {{number_key: shown_id}} AS ledger_key
    FROM (SELECT DISTINCT {{trimmed: seller_id}} AS seller_id FROM quality_history WHERE market = 'JP')
)
WHERE ledger_key IS NOT NULL
QUALIFY sellers_sharing > 1
