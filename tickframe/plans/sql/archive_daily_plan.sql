-- The markets that each day's lists put up for archiving.
-- uses: instrument_names
WITH judged AS (
    SELECT *, fetched_at::DATE - 1 AS archive_date, try_cast(expiry AS TIMESTAMPTZ)::DATE AS expiry_date
    FROM market_listings
)
SELECT DISTINCT archive_date, exchange, name AS market, instrument, IF(instrument IS NULL, 'skip', 'archive') AS action
FROM judged
LEFT JOIN instrument_names ON instrument_names.market = name
WHERE CASE exchange
    WHEN 'gateio' THEN name = 'BTC_USDT' OR split_part(name, '_', 1) IN (SELECT coin FROM subaccounts)
    WHEN 'ftx' THEN (enabled OR expiry_date >= archive_date) AND CASE source
        WHEN 'live' THEN type IN ('perpetual', 'future')
        WHEN 'expired' THEN type = 'future' AND expiry_date = archive_date + 1
    END
END
