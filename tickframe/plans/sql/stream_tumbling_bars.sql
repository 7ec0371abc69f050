-- Clock-aligned bars of 5 and 15 minutes, gaps left open.
-- uses: complete_bars
SELECT
    symbol, minutes, time_bucket(to_minutes(minutes), m.start) AS start, arg_min(open, m.start) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, m.start) AS close, sum(volume) AS volume, count(*)::INT AS bars
FROM (SELECT *, unnest([5, 15]) AS minutes FROM complete_bars) m
GROUP BY ALL
