-- uses: zscores, trade_counts
SELECT g.event_id,
    [COALESCE(CAST(g.quantity AS DOUBLE), 0), COALESCE(CAST(g.price_usd AS DOUBLE), 0),
     COALESCE(CAST(g.notional_usd AS DOUBLE), 0), COALESCE(z.z_qty, 0), COALESCE(z.z_price, 0),
     COALESCE(CAST(c.client_trade_count_7d AS DOUBLE), 0)] AS features
FROM ledger_gold g
LEFT JOIN zscores z ON z.event_id = g.event_id
LEFT JOIN trade_counts c ON c.event_id = g.event_id
