-- Spread changes per minute, beside the mid price at the first change two active minutes later.
-- uses: snapshot_tops
WITH spreads AS (
    SELECT DISTINCT *, greatest(round(ifnull(ask, 0) - ifnull(bid, 0), 8), 0) AS spread FROM snapshot_tops
), changes AS (
    SELECT * FROM spreads
    QUALIFY spread <> lag(spread, 1, 0) OVER (PARTITION BY exchange, symbol ORDER BY time, seq)
), active AS (
    SELECT
        exchange, symbol, date_trunc('minute', time) AS minute, count(*) AS spread_changes,
        first((bid + ask) / 2 ORDER BY time, seq) AS midprice
    FROM changes
    GROUP BY ALL
)
SELECT
    exchange, symbol, minute, spread_changes,
    lead(minute, 2) OVER market AS later_minute, lead(midprice, 2) OVER market AS later_midprice
FROM active
WINDOW market AS (PARTITION BY exchange, symbol ORDER BY minute)
QUALIFY later_minute IS NOT NULL
