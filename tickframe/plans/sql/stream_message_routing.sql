-- What becomes of each message of the futures venue.
WITH parsed AS (
    SELECT seq, IF(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS body
    FROM venue_messages
    WHERE venue = 'ftx'
)
SELECT
    seq,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN (body ->> 'type') IN ('subscribed', 'error') THEN body ->> 'type'
        WHEN ifnull(json_type(body, 'data'), 'NULL') = 'NULL' THEN 'no_data'
        WHEN (body ->> 'channel') IN ('ticker', 'trades', 'orderbook', 'orders', 'open_orders', 'fills', 'candles')
            THEN 'routed'
        ELSE 'unknown_channel'
    END AS outcome,
    body ->> 'channel' AS channel,
    body ->> 'market' AS market,
    CASE
        WHEN outcome <> 'routed' THEN 0
        WHEN json_type(body, 'data') = 'ARRAY' THEN json_array_length(body, 'data')::INT
        ELSE 1
    END AS records
FROM parsed
