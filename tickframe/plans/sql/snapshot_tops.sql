-- Each archived snapshot's best levels and side volumes, with NaN as null.
SELECT
    seq, make_timestamp(epoch_us(time)) AS time, exchange, symbol,
    nullif(bidprice0::VARCHAR, 'nan')::DOUBLE AS bid, nullif(bidsize0::VARCHAR, 'nan')::DOUBLE AS bid_size,
    nullif(askprice0::VARCHAR, 'nan')::DOUBLE AS ask, nullif(asksize0::VARCHAR, 'nan')::DOUBLE AS ask_size,
    ifnull(list_sum(list_filter(bid_sizes, lambda size: NOT isnan(size))), 0) AS bid_volume,
    ifnull(list_sum(list_filter(ask_sizes, lambda size: NOT isnan(size))), 0) AS ask_volume
FROM (
    SELECT *, list_value(*COLUMNS('^bidsize')) AS bid_sizes, list_value(*COLUMNS('^asksize')) AS ask_sizes
    FROM book_snapshots
)
