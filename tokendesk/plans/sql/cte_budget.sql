-- uses: flash
budget AS (
    SELECT trade_month, asset_class, gross_volume_usd,
        COALESCE(
            AVG(CAST(gross_volume_usd AS DOUBLE)) OVER (
                PARTITION BY asset_class ORDER BY trade_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            CAST(gross_volume_usd AS DOUBLE)) * 1.02 AS budget_gross_volume_usd
    FROM flash
)
