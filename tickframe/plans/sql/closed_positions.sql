-- The positions that were held at one successful poll and not at the next.
-- uses: held_positions
WITH polls AS (
    SELECT
        subaccount, make_timestamp(epoch_us(polled_at)) AS last_seen_at,
        lead(last_seen_at) OVER (PARTITION BY subaccount ORDER BY polled_at) AS closed_at
    FROM account_polls
    WHERE positions IS NOT NULL
)
SELECT p.subaccount, was.future AS market, closed_at, last_seen_at, was.net_size AS last_net_size
FROM polls p
JOIN held_positions was ON was.subaccount = p.subaccount AND was.polled_at = last_seen_at
ANTI JOIN held_positions still
    ON still.subaccount = p.subaccount AND still.polled_at = closed_at AND still.future = was.future
WHERE closed_at IS NOT NULL
