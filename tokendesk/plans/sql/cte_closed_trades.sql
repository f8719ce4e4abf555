-- uses: typed
closed_trades AS (
    SELECT source, event_id, trade_month, COALESCE(asset_class, 'unclassified') AS asset_class,
        CAST(t_quantity AS DECIMAL(38, 6)) * t_price_usd AS notional_usd
    FROM (
        SELECT t.*, m.trade_month, ROW_NUMBER() OVER (
            PARTITION BY m.trade_month, source, event_id
            ORDER BY valid DESC, received_at DESC,
                "timestamp" NULLS FIRST, t.symbol NULLS FIRST, side NULLS FIRST, quantity NULLS FIRST, price_usd NULLS FIRST,
                counterparty NULLS FIRST, chain_or_broker NULLS FIRST, settlement_ref NULLS FIRST
        ) AS rn
        FROM (SELECT DISTINCT strftime(t_timestamp, '%Y-%m') AS trade_month FROM typed WHERE valid) m
        JOIN typed t ON received_at < CAST(m.trade_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH
    ) c LEFT JOIN asset_classes a ON c.symbol = a.symbol
    WHERE rn = 1 AND valid AND strftime(t_timestamp, '%Y-%m') = trade_month
)
