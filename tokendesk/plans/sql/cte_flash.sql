-- uses: classified
flash AS (
    SELECT trade_month, asset_class,
        SUM(notional_usd) AS gross_volume_usd,
        SUM(CASE WHEN side = 'SELL' THEN notional_usd ELSE -notional_usd END) AS net_flow_usd,
        CAST(COUNT(*) AS BIGINT) AS trade_count,
        CAST(SUM(notional_usd) AS DOUBLE) / COUNT(*) AS avg_ticket_usd
    FROM classified
    GROUP BY trade_month, asset_class
)
