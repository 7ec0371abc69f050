-- Each distinct trade with the last snapshot at or before it.
-- uses: distinct_trades, snapshot_tops
WITH books AS (
    SELECT * FROM snapshot_tops
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, time ORDER BY seq DESC) = 1
)
SELECT
    t.seq, t.exchange, t.symbol, t.time, price, side,
    b.seq AS book_seq, b.time AS book_time, bid AS bid_price, ask AS ask_price, (bid + ask) / 2 AS midprice
FROM distinct_trades t
ASOF LEFT JOIN books b ON t.exchange = b.exchange AND t.symbol = b.symbol AND t.time >= b.time
