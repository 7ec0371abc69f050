-- The trades of the named markets, flagged if a liquidation carries their id.
-- uses: feed_documents, instrument_names
SELECT
    seq, time, exchange, symbol, instrument, id AS trade_id, price, size, side,
    EXISTS (
        FROM feed_documents forced
        WHERE forced.kind = 'liquidation'
            AND forced.exchange = trade.exchange AND forced.symbol = trade.symbol AND forced.id = trade.id
    ) AS liquidation
FROM feed_documents trade
JOIN instrument_names ON market = symbol
WHERE kind = 'trade'
