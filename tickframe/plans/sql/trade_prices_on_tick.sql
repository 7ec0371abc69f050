-- Each distinct trade's price in hundred-millionths, rounded half-even to the market's tick.
-- uses: distinct_trades, current_listings
SELECT
    seq, t.exchange, symbol,
    round(price * 1e8)::BIGINT AS price_units,
    nullif(greatest(try_cast(round(price_increment * 1e8) AS BIGINT), 0), 0) AS tick_units,
    round_even(price_units / tick_units, 0)::BIGINT * tick_units AS rounded_units,
    rounded_units <> price_units AS off_tick,
    CASE WHEN side IN ('buy', 'bid') THEN 1 WHEN side IN ('sell', 'ask') THEN 2 ELSE -1 END AS side_code
FROM distinct_trades t
LEFT JOIN current_listings l ON l.exchange = t.exchange AND l.name = t.symbol
