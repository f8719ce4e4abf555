-- uses: gold
trades AS (
    SELECT event_id, client_id, symbol, side, quantity, price_usd, "timestamp"
    FROM gold WHERE client_id IS NOT NULL
)
