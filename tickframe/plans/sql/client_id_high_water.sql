-- The highest client order id so far, per instrument and trading day.
-- uses: stream_order_updates
WITH ids AS (
    SELECT
        seq,
        instrument,
        (received_at - INTERVAL 5 MINUTE)::DATE AS trading_day,
        IF(regexp_full_match(client_id, '\d{1,18}'), try_cast(client_id AS BIGINT), NULL) AS client_id
    FROM stream_order_updates
    JOIN venue_messages USING (seq)
    WHERE instrument <> ''
)
SELECT *, ifnull(max(client_id) OVER (PARTITION BY instrument, trading_day ORDER BY seq), 0) AS high_water
FROM ids
