SELECT {{trimmed: seller_id}} AS seller_id, recipient_pos, recipient, is_valid
FROM {{address_pieces: contacts}}
WHERE email <> ''
