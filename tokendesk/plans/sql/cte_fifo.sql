-- uses: positions
fifo AS (
    SELECT b.client_id, b.symbol, b.event_id AS buy_event_id, s.event_id AS sell_event_id,
        b."timestamp" AS buy_date, s."timestamp" AS sell_date,
        CAST(least(b.b, s.e) - greatest(b.b - b.quantity, s.e_prev) AS DECIMAL(18, 6)) AS quantity,
        b.price_usd AS buy_price_usd, s.price_usd AS sell_price_usd
    FROM positions b
    JOIN positions s
      ON b.client_id = s.client_id AND b.symbol = s.symbol
     AND b.side = 'BUY' AND s.side <> 'BUY'
     AND b.b - b.quantity < s.e AND s.e_prev < b.b
    WHERE s.e > s.e_prev
)
