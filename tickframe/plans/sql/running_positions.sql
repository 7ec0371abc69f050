-- The net position after each fill, and what was paid since it was last flat.
-- uses: own_futures_messages
WITH fills AS (
    SELECT
        seq,
        try_cast(data ->> 'id' AS BIGINT) AS fill_id,
        data ->> 'future' AS market,
        try_cast(data ->> 'price' AS DECIMAL(19, 8)) AS price,
        try_cast(data ->> 'size' AS DECIMAL(19, 8)) * IF((data ->> 'side') = 'buy', 1, -1) AS signed_size
    FROM own_futures_messages
    WHERE channel = 'fills' AND fill_id IS NOT NULL AND market IS NOT NULL AND price + signed_size IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY subaccount, fill_id)
), held AS (
    SELECT *, sum(signed_size) OVER (PARTITION BY market ORDER BY seq) AS net_size FROM fills
), spells AS (
    SELECT *, count(*) FILTER (net_size = 0) OVER (PARTITION BY market ORDER BY seq) AS spell FROM held
)
SELECT
    seq, fill_id, market, signed_size::DOUBLE AS signed_size, net_size::DOUBLE AS position,
    sum(IF(net_size = 0, 0, price * signed_size)) OVER (PARTITION BY market, spell ORDER BY seq)::DOUBLE AS notional,
    IF(net_size = 0, 0, notional / net_size) AS avg_price
FROM spells
