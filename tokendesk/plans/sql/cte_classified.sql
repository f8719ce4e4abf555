-- uses: gold
classified AS (
    SELECT g.source, g.event_id, g.symbol, COALESCE(a.asset_class, 'unclassified') AS asset_class,
           g.trade_month, g.side, g.notional_usd
    FROM gold g LEFT JOIN asset_classes a ON g.symbol = a.symbol
)
