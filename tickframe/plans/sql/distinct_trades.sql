-- The archived trades without repeated rows, with NaN as null.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(time)) AS time,
    nullif(price::VARCHAR, 'nan')::DOUBLE AS price,
    nullif(size::VARCHAR, 'nan')::DOUBLE AS size
)
FROM market_trades
