-- Mean and deviation of the book measures per lake symbol and bucket.
-- uses: snapshot_tops
WITH measured AS (
    SELECT
        exchange,
        CASE
            WHEN regexp_full_match(symbol, '[^-]+-PERP') THEN replace(symbol, '-PERP', 'USDP')
            WHEN regexp_full_match(symbol, '[^-]+-(\d{4})?(0[1-9]|1[0-2])\d\d') THEN
                split_part(symbol, '-', 1) || 'FGHJKMNQUVXZ'[symbol[-4:-3]::INT]
                || IF(symbol[-5] = '-', '20', symbol[-6:-5])
            ELSE symbol
        END AS symbol,
        time,
        ask - bid AS spread,
        (ask + bid) / 2 AS midprice,
        bid_size / nullif(bid_size + ask_size, 0) AS bbo_imbalance,
        bid_volume / nullif(bid_volume + ask_volume, 0) AS book_imbalance,
        unnest([10, 30, 60]) AS seconds
    FROM snapshot_tops
    WHERE time >= '2019-01-01'
)
SELECT
    exchange, symbol, seconds || '_second_bucketing' AS bucket_size,
    time_bucket(to_seconds(seconds), time) AS timestamp, count(*) AS count_events,
    avg(spread) AS spread_mean, stddev_samp(spread) AS spread_std,
    avg(midprice) AS midprice_mean, stddev_samp(midprice) AS midprice_std,
    avg(bbo_imbalance) AS bbo_imbalance_mean, stddev_samp(bbo_imbalance) AS bbo_imbalance_std,
    avg(book_imbalance) AS book_imbalance_mean, stddev_samp(book_imbalance) AS book_imbalance_std
FROM measured
GROUP BY ALL
