-- Each feed line as a JSON object, with its kind and time.
WITH parsed AS (
    SELECT
        seq, exchange, symbol,
        IF(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS body,
        body ->> 'type' AS type,
        type IN ('book_change', 'book_snapshot') AS is_book,
        try_cast(body ->> IF(is_book AND exchange = 'gateio', 'localTimestamp', 'timestamp') AS TIMESTAMPTZ) AS time,
        try_cast(body ->> 'id' AS BIGINT) AS id,
        round(try_cast(body ->> 'price' AS DOUBLE), 8) AS price,
        try_cast(body ->> 'amount' AS DOUBLE) AS size,
        MAP {'buy': 'buy', 'bid': 'buy', 'sell': 'sell', 'ask': 'sell'}[body ->> 'side'] AS side,
        from_json(body, '{"bids": [{"price": "DOUBLE", "amount": "DOUBLE"}]}').bids AS bids,
        from_json(body, '{"asks": [{"price": "DOUBLE", "amount": "DOUBLE"}]}').asks AS asks
    FROM feed_messages
)
SELECT
    *,
    CASE
        WHEN is_book AND time IS NOT NULL AND bids IS NOT NULL AND asks IS NOT NULL
            AND [entry FOR entry IN bids || asks IF entry.price + entry.amount IS NULL] = []
            THEN IF(
                IF(type = 'book_change', (body -> 'isSnapshot') = 'true', (body ->> 'name') IS DISTINCT FROM 'quote'),
                'snapshot',
                'delta'
            )
        WHEN type = 'trade' AND time IS NOT NULL AND price + size IS NOT NULL AND side IS NOT NULL THEN 'trade'
        WHEN type = 'liquidation' AND id IS NOT NULL THEN 'liquidation'
        WHEN body IS NULL OR is_book OR type IN ('trade', 'liquidation') THEN 'invalid'
        ELSE 'ignored'
    END AS kind
FROM parsed
