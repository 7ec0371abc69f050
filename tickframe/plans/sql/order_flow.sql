-- The faded, signed notional of the last ten trades at each trade.
-- uses: numbered_trades, trades_with_mid
WITH flows AS (
    SELECT
        now.seq, exchange, symbol, now.time,
        sum(past.signed_notional * exp(-(epoch_us(now.time - past.time) // 1000000) / 60)) AS flow
    FROM (SELECT * REPLACE (trade_no - unnest(range(10)) AS trade_no) FROM numbered_trades) now
    JOIN numbered_trades past USING (exchange, symbol, trade_no)
    GROUP BY ALL
)
SELECT flows.*, greatest(flow, 0) AS positive_flow, IF(flow < 0, -flow, 0) AS negative_flow, midprice
FROM flows
JOIN trades_with_mid USING (seq)
