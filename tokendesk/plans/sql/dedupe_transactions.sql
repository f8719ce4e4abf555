-- uses: best
SELECT source, event_id, "timestamp", symbol, side, quantity, price_usd, client_id, counterparty,
       chain_or_broker, settlement_ref, extraction_confidence, received_at
FROM best
