-- The time between the last lines of two actions of an order.
-- uses: order_actions
WITH last_times AS (
    SELECT source_file, orderid, action, arg_max(ts, line_no) AS ts
    FROM order_actions
    WHERE orderid <> -1
    GROUP BY ALL
)
SELECT
    source_file, orderid, earlier.action AS from_state, later.action AS to_state,
    earlier.ts AS from_ts, later.ts AS to_ts, epoch_us(later.ts) - epoch_us(earlier.ts) AS latency_us
FROM last_times earlier
JOIN last_times later USING (source_file, orderid)
WHERE (earlier.action = 'new' AND later.action IN ('confirm_new', 'pending_mass_cancel'))
    OR (earlier.action = 'pending_mass_cancel' AND later.action IN ('confirm_cxl', 'fill'))
