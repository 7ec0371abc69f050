-- The futures that were listed and not yet expired on each day of the backfill.
-- uses: current_listings, instrument_names
WITH futures AS (
    SELECT
        name,
        instrument,
        try_cast(trim(listed_at) AS TIMESTAMP)::DATE AS since,
        try_cast(expiry AS TIMESTAMPTZ)::DATE AS until
    FROM current_listings
    LEFT JOIN instrument_names ON market = name
    WHERE exchange = 'ftx' AND type IN ('perpetual', 'future')
)
SELECT
    day::DATE AS day,
    count(name) AS market_count,
    ifnull(string_agg(instrument, ',' ORDER BY instrument), '') AS instruments
FROM range(DATE '2019-08-08', DATE '2020-04-03', INTERVAL 1 DAY) AS days(day)
LEFT JOIN futures ON day BETWEEN ifnull(since, day) AND ifnull(until, day)
GROUP BY ALL
