WITH keyed_sellers AS (
    SELECT {{trimmed: seller_id}} AS id, market FROM sellers WHERE seller_id IS NOT NULL AND market IS NOT NULL
), history AS (
    SELECT 'quality_history' AS table_name, count(*) AS total_rows,
           count(*) FILTER (date_kpi IS NULL OR h.market IS NULL OR seller_id IS NULL) AS null_key,
           count(*) FILTER (
               nb_defective_issue IS NULL OR nb_appearance_issue IS NULL OR nb_orderline_delivered_30d IS NULL
           ) AS null_count,
           count(*) FILTER (
               least(nb_defective_issue, nb_appearance_issue, nb_orderline_delivered_30d) < 0
           ) AS negative_count,
           count(*) FILTER (
               greatest(nb_defective_issue, nb_appearance_issue) > nb_orderline_delivered_30d
           ) AS issues_exceed_delivered,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quality_history)) AS repeated_row,
           count(*) FILTER (seller_id IS NOT NULL AND h.market IS NOT NULL AND s.id IS NULL) AS unknown_seller
    FROM quality_history h
    LEFT JOIN (SELECT DISTINCT * FROM keyed_sellers) s ON s.id = {{trimmed: seller_id}} AND s.market = h.market
), dimension AS (
    SELECT 'sellers' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM keyed_sellers) AS null_key,
           (SELECT count(*) - count(DISTINCT (id, market)) FROM keyed_sellers) AS repeated_key
    FROM sellers
), addresses AS (
    SELECT 'contacts' AS table_name, count(*) AS total_rows,
           count(seller_id) - count(DISTINCT {{trimmed: seller_id}}) AS repeated_key,
           count(*) FILTER (
               email IS NULL OR email NOT IN (SELECT email FROM {{address_pieces: contacts}} WHERE is_valid)
           ) AS no_valid_address
    FROM contacts
)
SELECT table_name, rule_name, failing_rows, total_rows
FROM (
    UNPIVOT (FROM history UNION ALL BY NAME FROM dimension UNION ALL BY NAME FROM addresses)
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME rule_name VALUE failing_rows
)
