-- uses: gold
SELECT date_trunc('hour', g."timestamp") AS hour_start, COALESCE(a.asset_class, 'unclassified') AS asset_class,
       SUM(g.notional_usd) AS gross_volume_usd, CAST(COUNT(*) AS BIGINT) AS trade_count
FROM gold g LEFT JOIN asset_classes a ON g.symbol = a.symbol
WHERE g.source = 'blockchain_ledger'
GROUP BY 1, 2
