-- The 40 most recent distinct trades of each market.
-- uses: distinct_trades
SELECT
    exchange, symbol,
    (row_number() OVER (PARTITION BY exchange, symbol ORDER BY time DESC, seq DESC))::INT AS recency,
    seq, time, trade_id, price, size, side
FROM distinct_trades
QUALIFY recency <= 40
