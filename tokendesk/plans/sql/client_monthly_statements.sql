-- uses: statement_months, positions, realized, ledger_gold
SELECT client_id, symbol, trade_month, CAST(quantity AS DECIMAL(28, 6)) AS closing_quantity,
    CAST(cost AS DECIMAL(38, 12)) AS closing_cost_usd, price AS closing_price_usd,
    CAST(value AS DECIMAL(38, 12)) AS closing_value_usd, CAST(gain AS DECIMAL(38, 12)) AS realized_gain_usd,
    CAST(gain + (value - cost) - CASE WHEN nth = 1 THEN 0 ELSE earlier END AS DECIMAL(38, 12)) AS profit_usd
FROM (
    SELECT *, ROW_NUMBER() OVER w AS nth, LAG(value - cost) OVER w AS earlier
    FROM (
        SELECT m.client_id, m.symbol, m.trade_month, price, COALESCE(quantity, 0) AS quantity, COALESCE(cost, 0) AS cost,
            COALESCE(gain, 0) AS gain,
            CASE WHEN COALESCE(quantity, 0) = 0 THEN 0 ELSE CAST(quantity AS DECIMAL(38, 6)) * price END AS value
        FROM statement_months m
        LEFT JOIN (
            SELECT client_id, symbol, trade_month, SUM(remaining) AS quantity,
                SUM(CAST(remaining AS DECIMAL(38, 6)) * price_usd) AS cost
            FROM (
                SELECT m.*, side, price_usd, CAST(b - greatest(b - quantity, MAX(e) OVER (
                    PARTITION BY m.client_id, m.symbol, m.trade_month)) AS DECIMAL(18, 6)) AS remaining
                FROM statement_months m JOIN positions p
                  ON m.client_id = p.client_id AND m.symbol = p.symbol AND strftime(p."timestamp", '%Y-%m') <= m.trade_month
            )
            WHERE side = 'BUY' AND remaining > 0
            GROUP BY ALL
        ) USING (client_id, symbol, trade_month)
        LEFT JOIN (
            SELECT client_id, symbol, strftime(sell_date, '%Y-%m') AS trade_month, SUM(gain_loss_usd) AS gain
            FROM realized GROUP BY ALL
        ) USING (client_id, symbol, trade_month)
        LEFT JOIN (
            SELECT m.symbol, m.trade_month, arg_max(price_usd, ("timestamp", event_id)) AS price
            FROM (SELECT DISTINCT symbol, trade_month FROM statement_months) m
            JOIN ledger_gold g ON g.symbol = m.symbol AND g.trade_month <= m.trade_month
            GROUP BY ALL
        ) USING (symbol, trade_month)
    )
    WINDOW w AS (PARTITION BY client_id, symbol ORDER BY trade_month)
)
