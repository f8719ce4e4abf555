-- uses: realized, ledger_gold
SELECT client_id, symbol,
    CAST(open_quantity AS DECIMAL(28, 6)) AS open_quantity, CAST(open_cost AS DECIMAL(38, 12)) AS open_cost_usd, last_price_usd,
    CAST(market_value AS DECIMAL(38, 12)) AS market_value_usd, CAST(realized_gain AS DECIMAL(38, 12)) AS realized_gain_usd,
    CAST(market_value - open_cost AS DECIMAL(38, 12)) AS unrealized_gain_usd,
    CAST(realized_gain + market_value - open_cost AS DECIMAL(38, 12)) AS total_gain_usd
FROM (
    SELECT a.client_id, a.symbol, COALESCE(open_quantity, 0) AS open_quantity, COALESCE(open_cost, 0) AS open_cost, last_price_usd,
        CASE WHEN COALESCE(open_quantity, 0) = 0 THEN 0 ELSE CAST(open_quantity AS DECIMAL(38, 6)) * last_price_usd END AS market_value,
        COALESCE(realized_gain, 0) AS realized_gain
    FROM (SELECT DISTINCT client_id, symbol FROM trades) a
    LEFT JOIN (
        SELECT client_id, symbol, SUM(remaining) AS open_quantity, SUM(CAST(remaining AS DECIMAL(38, 6)) * price_usd) AS open_cost
        FROM (
            SELECT *, CAST(b - greatest(b - quantity, e_final) AS DECIMAL(18, 6)) AS remaining
            FROM (SELECT *, MAX(e) OVER (PARTITION BY client_id, symbol) AS e_final FROM positions)
            WHERE side = 'BUY' AND b > greatest(b - quantity, e_final)
        )
        GROUP BY ALL
    ) o USING (client_id, symbol)
    LEFT JOIN (SELECT client_id, symbol, SUM(gain_loss_usd) AS realized_gain FROM realized GROUP BY ALL) r USING (client_id, symbol)
    LEFT JOIN (SELECT symbol, arg_max(price_usd, ("timestamp", event_id)) AS last_price_usd FROM ledger_gold GROUP BY ALL) p USING (symbol)
)
