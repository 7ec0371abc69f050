-- Per file, the attempts to cancel orders that were filled.
-- uses: order_actions, filled_order_history
SELECT
    source_file,
    count(DISTINCT orderid) AS filled_orders,
    count(*) FILTER (action = 'fill') AS fill_rows,
    count(*) FILTER (action IN ('cancel', 'mass_cancel')) AS cancel_attempts,
    cancel_attempts / nullif(fill_rows, 0) AS attempts_per_fill
FROM (SELECT DISTINCT source_file FROM order_actions)
LEFT JOIN filled_order_history USING (source_file)
GROUP BY source_file
