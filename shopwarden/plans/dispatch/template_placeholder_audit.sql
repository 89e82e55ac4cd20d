SELECT * FROM {{placeholder_uses: NULL}}
