-- The position entries of each poll in which something is held.
SELECT * FROM (
    SELECT make_timestamp(epoch_us(polled_at)) AS polled_at, subaccount, unnest(positions, recursive := true)
    FROM account_polls
)
WHERE future IS NOT NULL AND nullif(net_size::VARCHAR, 'nan')::DOUBLE <> 0
