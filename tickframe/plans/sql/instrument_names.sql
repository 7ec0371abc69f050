-- The desk's name for every market that occurs in the tables and has one.
WITH markets AS (
    SELECT symbol AS market FROM feed_messages
    UNION SELECT name FROM market_listings
    UNION SELECT try_cast(payload AS JSON) ->> '$.data.market' FROM venue_messages
), endings AS (
    SELECT 'PERP' AS suffix, 'USDP' AS ending
    UNION ALL
    SELECT strftime(day, '%Y%m%d')[IF(year(day) = 2020, 5, 1):], 'FGHJKMNQUVXZ'[month(day)] || strftime(day, '%y')
    FROM range(DATE '2019-01-01', DATE '2022-01-01', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) IN (1, 5) AND day(last_day(day)) - day(day) < 7
)
SELECT market, replace(market, '_', '') AS instrument
FROM markets
WHERE regexp_full_match(market, '[A-Z0-9]+_[A-Z0-9]+')
UNION ALL
SELECT market, split_part(market, '-', 1) || ending
FROM markets
JOIN endings ON suffix = regexp_extract(market, '^[A-Z0-9]+-(.+)$', 1)
