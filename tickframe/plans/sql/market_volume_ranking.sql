-- The live markets worth quoting, by falling volume.
-- uses: current_listings
SELECT
    name AS book,
    (row_number() OVER (ORDER BY volume_usd_24h DESC, name))::INT AS rank,
    CASE
        WHEN contains(name, 'BTC') THEN 2500
        WHEN regexp_matches(name, 'ETH|XRP|EOS') THEN 1500
        WHEN contains(name, 'USDT') THEN 250
        ELSE 1000
    END AS award,
    volume_usd_24h AS volume,
    CASE award WHEN 2500 THEN 20000 WHEN 1500 THEN 7500 ELSE 4000 END AS size
FROM current_listings
WHERE exchange = 'ftx' AND source = 'live' AND volume_usd_24h::VARCHAR <> 'nan'
    AND NOT regexp_matches(name, '/USD|/BTC|MOVE|1227')
