-- Each candle rule's account after every bar.
-- uses: complete_bars, candle_positions, position_fills
WITH traded AS (
    SELECT symbol, rule, time AS start, sum(quantity) AS bought, sum(quantity * price + commission) AS paid
    FROM position_fills
    GROUP BY ALL
), valued AS (
    SELECT
        symbol, rule, start,
        ifnull(sum(bought) OVER series, 0)::INT AS holding, 10000 - ifnull(sum(paid) OVER series, 0) AS cash,
        cash + holding * close AS value
    FROM candle_positions
    JOIN complete_bars USING (symbol, start)
    LEFT JOIN traded USING (symbol, rule, start)
    WINDOW series AS (PARTITION BY symbol, rule ORDER BY start)
), peaked AS (
    SELECT *, greatest(max(value) OVER (PARTITION BY symbol, rule ORDER BY start), 10000) AS peak FROM valued
)
SELECT
    * EXCLUDE (peak),
    100 * (peak - value) / peak AS drawdown,
    max(drawdown) OVER (PARTITION BY symbol, rule ORDER BY start) AS max_drawdown
FROM peaked
