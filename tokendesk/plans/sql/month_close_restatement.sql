-- uses: closed_trades, classified
SELECT trade_month, asset_class,
    CAST(COALESCE(SUM(c.notional_usd), 0) AS DECIMAL(38, 12)) AS closed_volume_usd,
    COUNT(c.notional_usd) AS closed_trades,
    CAST(COALESCE(SUM(f.notional_usd) FILTER (c.notional_usd IS NULL), 0) AS DECIMAL(38, 12)) AS late_usd,
    COUNT(f.notional_usd) FILTER (c.notional_usd IS NULL) AS late_trades,
    CAST(COALESCE(SUM(COALESCE(f.notional_usd, 0) - c.notional_usd), 0) AS DECIMAL(38, 12)) AS corrected_usd,
    CAST(COALESCE(SUM(f.notional_usd), 0) AS DECIMAL(38, 12)) AS final_volume_usd
FROM closed_trades c
FULL JOIN classified f USING (source, event_id, trade_month, asset_class)
GROUP BY trade_month, asset_class
