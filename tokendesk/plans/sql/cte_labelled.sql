-- uses: ledger_gold
labelled AS (
    SELECT g.event_id, g."timestamp", g.symbol, g.counterparty,
        CAST(g.quantity AS DOUBLE) AS quantity, CAST(g.price_usd AS DOUBLE) AS price_usd,
        CAST(g.notional_usd AS DOUBLE) AS notional_usd,
        CAST(COALESCE(l.is_anomaly, 0) AS INTEGER) AS is_anomaly
    FROM ledger_gold g LEFT JOIN ledger_labels l ON g.event_id = l.event_id
)
