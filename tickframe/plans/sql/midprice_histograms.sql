-- Twenty equal bins per market and feature.
-- uses: midprice_dataset
WITH features AS (
    SELECT
        exchange, symbol,
        unnest(['mean_midprice', 'n_book_changes', 'pct_change']) AS feature,
        unnest([mean_midprice, n_book_changes, pct_change]) AS value
    FROM midprice_dataset
), ranges AS (
    SELECT
        exchange, symbol, feature,
        IF(max(value) - min(value) < 1e-12, 0.5, 0) AS margin,
        min(value) - margin AS low,
        max(value) + margin AS high
    FROM features
    GROUP BY exchange, symbol, feature
)
SELECT
    exchange, symbol, feature, bin,
    low + bin * (high - low) / 20 AS lower_edge,
    IF(bin = 19, high, low + (bin + 1) * (high - low) / 20) AS upper_edge,
    count(*) FILTER (least(floor(20 * (value - low) / (high - low) + 1e-7), 19) = bin) AS count
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges)
JOIN features USING (exchange, symbol, feature)
GROUP BY exchange, symbol, feature, bin, low, high
