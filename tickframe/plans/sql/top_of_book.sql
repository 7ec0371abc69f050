-- The top of each distinct snapshot, and how it differs from the one before.
-- uses: snapshot_tops
WITH tops AS (
    SELECT DISTINCT
        seq, time, exchange, symbol,
        ifnull(bid, 0) AS bid_price, ifnull(bid_size, 0) AS bid_size,
        ifnull(ask, 0) AS ask_price, ifnull(ask_size, 0) AS ask_size,
        bid_volume, ask_volume,
        greatest(round(ask_price - bid_price, 8), 0) AS spread
    FROM snapshot_tops
)
SELECT
    *,
    IF(bid_price > 0 AND ask_price > 0, bid_price + spread / 2, NULL) AS midprice,
    CASE
        WHEN spread <> lag(spread, 1, 0) OVER market THEN 'spread_update'
        WHEN [bid_price, bid_size, ask_price, ask_size]
            <> lag([bid_price, bid_size, ask_price, ask_size], 1, [0, 0, 0, 0]) OVER market THEN 'bbo_update'
        ELSE 'l2_update'
    END AS update_kind
FROM tops
WINDOW market AS (PARTITION BY exchange, symbol ORDER BY seq)
