-- A row per book entry, and one for every other line.
-- uses: feed_documents
WITH items AS (
    SELECT
        *,
        IF(kind IN ('snapshot', 'delta'), bids || asks, []) AS entries,
        unnest(generate_series(least(len(entries), 1), len(entries)))::INT AS item
    FROM feed_documents
)
SELECT
    seq, item, exchange, symbol, kind,
    IF(kind IN ('snapshot', 'delta', 'trade'), time, NULL) AS time,
    CASE WHEN kind = 'trade' THEN side WHEN item > 0 THEN IF(item <= len(bids), 'bid', 'ask') END AS side,
    IF(kind = 'trade', price, round(entries[item].price, 8)) AS price,
    IF(kind = 'trade', size, entries[item].amount) AS size,
    IF(kind IN ('trade', 'liquidation'), id, NULL) AS trade_id
FROM items
