-- uses: realized
washed AS (
    SELECT r.*,
        r.gain_loss_usd < 0 AND EXISTS (
            SELECT 1 FROM trades t
            WHERE t.client_id = r.client_id AND t.symbol = r.symbol AND t.side = 'BUY'
              AND t."timestamp" BETWEEN r.sell_date - INTERVAL 30 DAY AND r.sell_date + INTERVAL 30 DAY
        ) AS wash_sale_flag
    FROM realized r
)
