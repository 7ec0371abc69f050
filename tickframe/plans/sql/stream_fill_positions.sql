-- Each market's position after its last fill.
-- uses: running_positions
SELECT market, count(*) OVER (PARTITION BY market) AS fills, seq AS last_seq, position, notional, avg_price
FROM running_positions
QUALIFY seq = max(seq) OVER (PARTITION BY market)
