-- The levels that rest in each book at noon on 2 March 2020.
-- uses: feed_decode
WITH since_snapshot AS (
    SELECT *
    FROM feed_decode
    WHERE kind IN ('snapshot', 'delta') AND time <= TIMESTAMPTZ '2020-03-02 12:00:00+00'
    QUALIFY seq >= ifnull(max(seq) FILTER (kind = 'snapshot') OVER (PARTITION BY exchange, symbol), seq)
), levels AS (
    SELECT exchange, symbol, side, price, last(size ORDER BY seq, item) AS size
    FROM since_snapshot
    GROUP BY ALL
)
SELECT
    exchange, symbol, side, (row_number() OVER best_first - 1)::INT AS level, price, size,
    price * size AS notional,
    sum(size) OVER best_first AS cumulative_size
FROM levels
WHERE size <> 0
WINDOW best_first AS (PARTITION BY exchange, symbol, side ORDER BY IF(side = 'bid', -price, price))
