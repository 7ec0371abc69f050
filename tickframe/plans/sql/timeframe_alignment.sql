-- Each 15-minute bar with the latest hourly bar that ends no later than it does.
-- uses: bar_resample
WITH ended AS (SELECT *, start + to_minutes(minutes) AS ends_at FROM bar_resample)
SELECT
    f.symbol, f.start, f.close,
    s.start AS slow_start, s.open AS slow_open, s.high AS slow_high, s.low AS slow_low, s.close AS slow_close
FROM (FROM ended WHERE minutes = 15) f
ASOF LEFT JOIN (FROM ended WHERE minutes = 60) s ON f.symbol = s.symbol AND f.ends_at >= s.ends_at
