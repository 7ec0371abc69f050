-- Every minute from each symbol's first bar through its last.
-- uses: complete_bars
WITH grid AS (
    SELECT symbol, unnest(generate_series(min(start), max(start), INTERVAL 1 MINUTE)) AS start
    FROM complete_bars
    GROUP BY symbol
)
SELECT
    g.symbol, g.start, open, high, low, close, IF(g.start = b.start, volume, 0) AS volume, g.start > b.start AS filled,
    close / nullif(lag(close) OVER (PARTITION BY g.symbol ORDER BY g.start), 0) - 1 AS pct_change
FROM grid g
ASOF JOIN complete_bars b ON g.symbol = b.symbol AND g.start >= b.start
