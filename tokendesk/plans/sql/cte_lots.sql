-- uses: washed
lots AS (
    SELECT *,
        CASE WHEN wash_sale_flag THEN -gain_loss_usd ELSE 0 END AS disallowed_loss_usd,
        CASE WHEN wash_sale_flag THEN 0 ELSE gain_loss_usd END AS adjusted_gain_usd,
        CASE holding_period WHEN 'short_term' THEN 0.32 ELSE 0.18 END AS est_tax_rate,
        CAST(greatest(CASE WHEN wash_sale_flag THEN 0 ELSE gain_loss_usd END, 0) AS DOUBLE)
            * CASE holding_period WHEN 'short_term' THEN 0.32 ELSE 0.18 END AS est_tax_liability_usd
    FROM washed
)
