-- uses: best
SELECT source, event_id, t_timestamp AS "timestamp", symbol, side, t_quantity AS quantity,
       t_price_usd AS price_usd, client_id, counterparty, chain_or_broker, settlement_ref,
       extraction_confidence, received_at
FROM best
