-- Gap-free bars of 5, 15 and 60 minutes, without each symbol's first.
-- uses: bar_gap_fill
WITH rolled_up AS (
    SELECT
        symbol, minutes, time_bucket(to_minutes(minutes), m.start) AS start, arg_min(open, m.start) AS open,
        max(high) AS high, min(low) AS low, arg_max(close, m.start) AS close, sum(volume) AS volume
    FROM (SELECT *, unnest([5, 15, 60]) AS minutes FROM bar_gap_fill) m
    GROUP BY ALL
)
SELECT * FROM rolled_up
QUALIFY start > min(start) OVER (PARTITION BY symbol, minutes)
