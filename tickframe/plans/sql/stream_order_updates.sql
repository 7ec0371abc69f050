-- The desk's order updates, typed and named by instrument.
-- uses: own_futures_messages, instrument_names
SELECT
    seq,
    subaccount,
    try_cast(data ->> 'id' AS BIGINT) AS order_id,
    data ->> 'market' AS symbol,
    ifnull(instrument, '') AS instrument,
    data ->> 'side' AS side,
    data ->> 'type' AS type,
    data ->> 'status' AS status,
    data ->> 'clientId' AS client_id,
    try_cast(data ->> 'price' AS DOUBLE) AS price,
    try_cast(data ->> 'size' AS DOUBLE) AS size,
    try_cast(data ->> 'remainingSize' AS DOUBLE) AS remaining_size,
    try_cast(data ->> 'filledSize' AS DOUBLE) AS filled_size,
    try_cast(data ->> 'avgFillPrice' AS DOUBLE) AS avg_fill_price,
    strftime(received_at, '%d/%m/%Y %H:%M:%S UTC') AS date
FROM own_futures_messages
LEFT JOIN instrument_names ON market = (data ->> 'market')
WHERE channel = 'orders' AND order_id IS NOT NULL AND symbol IS NOT NULL AND status IS NOT NULL
