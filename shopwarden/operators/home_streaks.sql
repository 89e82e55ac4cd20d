-- The streaks of the default market.
SELECT * FROM {{market_streaks}} WHERE market = 'JP'
