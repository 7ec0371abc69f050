-- Each trade beside the flow at the trade before it on the same day.
-- uses: numbered_trades
WITH judged AS (
    SELECT
        *,
        time::DATE AS day,
        lag(time) OVER (PARTITION BY exchange, symbol, time::DATE ORDER BY trade_no) AS flow_time
    FROM numbered_trades
), looked_back AS (
    SELECT * REPLACE (trade_no - 1 - unnest(range(window_size)) AS trade_no)
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS window_size FROM judged)
), flows AS (
    SELECT
        now.seq, exchange, symbol, day, now.time, now.side, now.price * now.size AS notional, window_size,
        sum(past.signed_notional * exp(-(epoch_us(flow_time - past.time) // 1000000) / 60)) AS flow
    FROM looked_back now
    JOIN numbered_trades past USING (exchange, symbol, trade_no)
    WHERE past.time::DATE = day
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN abs(flow) <= 1e-9 THEN 'neutral'
        WHEN side = IF(flow > 0, 'buy', 'sell') THEN 'matched'
        ELSE 'unmatched'
    END AS outcome
FROM flows
