-- One row per message and valid address.
SELECT * FROM {{address_pieces: {{sheet_messages}}}} WHERE is_valid
