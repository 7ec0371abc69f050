-- Ten-second mean mids, their change, and the mean mid one minute later.
-- uses: snapshot_tops
WITH buckets AS (
    SELECT
        exchange, symbol, time_bucket(INTERVAL 10 SECONDS, time) AS timestamp,
        avg((bid + ask) / 2) AS mean_midprice, count(*) AS n_book_changes
    FROM snapshot_tops
    GROUP BY ALL
    HAVING mean_midprice IS NOT NULL
)
SELECT
    *,
    mean_midprice / nullif(lag(mean_midprice) OVER market, 0) - 1 AS pct_change,
    max(mean_midprice) OVER (market RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 1 MINUTE FOLLOWING) AS target
FROM buckets
WINDOW market AS (PARTITION BY exchange, symbol ORDER BY timestamp)
QUALIFY pct_change IS NOT NULL AND target IS NOT NULL
