-- Candle-colour signals, and the positions that three rules take on them.
-- uses: complete_bars
WITH coloured AS (
    SELECT *, lag(close > open) OVER (PARTITION BY symbol ORDER BY start) AS was_up FROM complete_bars
), signalled AS (
    SELECT
        symbol, unnest(['candle_both', 'candle_long', 'candle_short']) AS rule, start,
        CASE WHEN was_up AND close < open THEN -1 WHEN NOT was_up AND close > open THEN 1 ELSE 0 END AS signal
    FROM coloured
), followed AS (
    SELECT
        *,
        ifnull(last_value(nullif(signal, 0) IGNORE NULLS) OVER (PARTITION BY symbol, rule ORDER BY start), 0) AS latest
    FROM signalled
)
SELECT
    symbol, rule, start, signal,
    IF((rule, latest) IN (('candle_long', -1), ('candle_short', 1)), 0, latest) AS position
FROM followed
