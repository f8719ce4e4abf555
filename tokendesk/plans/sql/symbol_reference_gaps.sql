-- uses: gold
SELECT symbol, CAST(COUNT(*) AS BIGINT) AS trades, SUM(notional_usd) AS gross_volume_usd,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM gold g
WHERE NOT EXISTS (SELECT 1 FROM asset_classes a WHERE a.symbol = g.symbol)
GROUP BY symbol
