-- All lines of the orders that got a fill.
-- uses: order_actions
SELECT
    source_file, line_no, orderid,
    (row_number() OVER (PARTITION BY source_file, orderid ORDER BY line_no))::INT AS step,
    ts, action, fillqty
FROM order_actions
WHERE orderid IS NOT NULL
QUALIFY bool_or(action = 'fill') OVER (PARTITION BY source_file, orderid)
