-- uses: flash, budget
report AS (
    SELECT f.trade_month, f.asset_class, f.gross_volume_usd, f.net_flow_usd, f.trade_count,
        f.avg_ticket_usd, b.budget_gross_volume_usd,
        CAST(f.gross_volume_usd AS DOUBLE) - b.budget_gross_volume_usd AS variance_usd,
        abs((CAST(f.gross_volume_usd AS DOUBLE) - b.budget_gross_volume_usd)
            / NULLIF(b.budget_gross_volume_usd, 0)) AS variance_pct,
        COALESCE(abs((CAST(f.gross_volume_usd AS DOUBLE) - b.budget_gross_volume_usd)
            / NULLIF(b.budget_gross_volume_usd, 0)) > 0.05, false) AS variance_flag
    FROM flash f JOIN budget b USING (trade_month, asset_class)
)
