-- The highest client order id of each instrument and trading day.
-- uses: client_id_high_water
SELECT instrument, trading_day, max(high_water) AS high_water FROM client_id_high_water GROUP BY ALL
