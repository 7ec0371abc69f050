-- The futures venue's data-bearing messages to the desk's subaccounts.
SELECT seq, received_at, subaccount, body ->> 'channel' AS channel, body -> 'data' AS data
FROM (SELECT *, try_cast(payload AS JSON) AS body FROM venue_messages)
WHERE venue = 'ftx' AND subaccount IS NOT NULL AND ifnull(body ->> 'type', '') NOT IN ('subscribed', 'error')
