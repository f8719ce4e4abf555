-- uses: fifo
realized AS (
    SELECT client_id, symbol, buy_event_id, sell_event_id, buy_date, sell_date, quantity,
        CAST(quantity AS DECIMAL(38, 6)) * sell_price_usd AS proceeds_usd,
        CAST(quantity AS DECIMAL(38, 6)) * buy_price_usd AS cost_basis_usd,
        CAST(quantity AS DECIMAL(38, 6)) * sell_price_usd - CAST(quantity AS DECIMAL(38, 6)) * buy_price_usd
            AS gain_loss_usd,
        CASE WHEN days > 365 THEN 'long_term' ELSE 'short_term' END AS holding_period,
        days AS holding_days
    FROM (
        SELECT *, CAST(floor((epoch_us(sell_date) - epoch_us(buy_date)) / 86400000000.0) AS BIGINT) AS days
        FROM fifo
    )
)
