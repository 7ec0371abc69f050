-- The valid ticks whose book clock lies within trading hours.
-- uses: valid_ticks
SELECT
    seq, exchange, symbol, trade_date, event, time_ms,
    max(time_ms) OVER (PARTITION BY exchange, symbol, trade_date ORDER BY seq) AS clock_ms
FROM valid_ticks
QUALIFY clock_ms >= 34200000 AND clock_ms < 57600000
