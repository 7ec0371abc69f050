-- The latest revision of each minute that has all four prices.
SELECT
    symbol, epoch_ms(time) AS start, open, high, low, close,
    ifnull(nullif(volume::VARCHAR, 'nan')::DOUBLE, 0) AS volume
FROM minute_bars
WHERE (open + high + low + close)::VARCHAR <> 'nan'
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq DESC) = 1
