-- Each market's most recently fetched row.
SELECT * FROM market_listings
QUALIFY row_number() OVER (PARTITION BY exchange, name ORDER BY fetched_at DESC) = 1
