-- The legs that trade each change of a candle rule's position at the next bar's open.
-- uses: complete_bars, candle_positions
WITH changes AS (
    SELECT symbol, rule, start, open, lag(position, 2, 0) OVER series AS was, lag(position, 1, 0) OVER series AS wanted
    FROM candle_positions
    JOIN complete_bars USING (symbol, start)
    WINDOW series AS (PARTITION BY symbol, rule ORDER BY start)
    QUALIFY was <> wanted
)
SELECT
    symbol, rule, row_number() OVER (PARTITION BY symbol, rule ORDER BY start, leg) AS fill_no,
    start AS time, leg, quantity, open AS price, 0.00075 * open AS commission
FROM (SELECT *, unnest(['close', 'open']) AS leg, unnest([-was, wanted]) AS quantity FROM changes)
WHERE quantity <> 0
