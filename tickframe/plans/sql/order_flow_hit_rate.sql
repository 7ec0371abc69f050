-- How often the flow foretold the next trade's side.
-- uses: order_flow_matches
SELECT
    exchange, symbol, day, window_size,
    count(*) FILTER (outcome = 'matched') AS matched,
    count(*) FILTER (outcome = 'unmatched') AS unmatched,
    count(*) FILTER (outcome = 'neutral') AS neutral,
    sum(IF(outcome = 'matched', notional, 0)) AS matched_notional,
    sum(IF(outcome = 'unmatched', notional, 0)) AS unmatched_notional
FROM order_flow_matches
GROUP BY ALL
