-- The faded, signed notional of the last ten trades at each whole minute.
-- uses: numbered_trades
WITH grid AS (
    SELECT
        exchange, symbol,
        unnest(range(date_trunc('minute', min(time)), max(time) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS grid_time
    FROM numbered_trades
    GROUP BY exchange, symbol
), wanted AS (
    SELECT g.*, t.trade_no - unnest(range(10)) AS trade_no
    FROM grid g
    ASOF LEFT JOIN (SELECT exchange, symbol, time, max(trade_no) AS trade_no FROM numbered_trades GROUP BY ALL) t
        ON g.exchange = t.exchange AND g.symbol = t.symbol AND g.grid_time >= t.time
)
SELECT
    exchange, symbol, grid_time, count(time)::INT AS trades, max(time) AS last_trade_time,
    ifnull(sum(signed_notional * exp(-((epoch_us(grid_time) - epoch_us(time)) // 1000000) / 60)), 0) AS flow
FROM wanted
LEFT JOIN numbered_trades USING (exchange, symbol, trade_no)
GROUP BY ALL
