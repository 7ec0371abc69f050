-- The ticks that a book can apply, with their price cut to eight decimals.
SELECT
    * REPLACE (regexp_extract(price, '^\d+(\.\d{1,8})?')::DOUBLE AS price),
    CASE event WHEN 'B' THEN 'bid' WHEN 'A' THEN 'ask' END AS side
FROM order_ticks
WHERE (event = 'T' OR event IN ('B', 'A') AND id_num <> '')
    AND qty >= 0 AND qty::VARCHAR <> 'nan' AND time_ms IS NOT NULL AND regexp_full_match(price, '\d+(\.\d+)?')
