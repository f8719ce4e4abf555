-- uses: positions
SELECT client_id, symbol, event_id AS buy_event_id, "timestamp" AS buy_date, price_usd AS buy_price_usd,
    CAST(b - greatest(b - quantity, e_final) AS DECIMAL(18, 6)) AS remaining_quantity
FROM (
    SELECT *, MAX(e) OVER (PARTITION BY client_id, symbol) AS e_final FROM positions
)
WHERE side = 'BUY' AND b - greatest(b - quantity, e_final) > 0
