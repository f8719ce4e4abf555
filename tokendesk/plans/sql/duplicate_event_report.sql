-- uses: normalized
SELECT source, event_id, CAST(COUNT(*) AS BIGINT) AS copies,
    CAST(COUNT(DISTINCT ("timestamp", symbol, side, quantity, price_usd, counterparty, chain_or_broker,
                         settlement_ref)) AS BIGINT) AS versions,
    MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM normalized
GROUP BY source, event_id
HAVING COUNT(*) >= 2
