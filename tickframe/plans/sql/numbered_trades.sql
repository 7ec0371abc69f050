-- The trades that have a price and a size, numbered in time order per market.
-- uses: distinct_trades
SELECT
    *,
    price * size * IF(side = 'buy', 1, -1) AS signed_notional,
    row_number() OVER (PARTITION BY exchange, symbol ORDER BY time, seq) AS trade_no
FROM distinct_trades
WHERE price IS NOT NULL AND size IS NOT NULL
