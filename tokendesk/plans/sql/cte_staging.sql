-- uses: lots
staging AS (
    SELECT client_id, symbol, holding_period,
        SUM(proceeds_usd) AS total_proceeds_usd,
        SUM(cost_basis_usd) AS total_cost_basis_usd,
        SUM(adjusted_gain_usd) AS net_gain_loss_usd,
        SUM(disallowed_loss_usd) AS disallowed_wash_sale_loss_usd,
        SUM(est_tax_liability_usd) AS est_tax_liability_usd,
        CAST(COUNT(*) AS BIGINT) AS lot_count
    FROM lots
    GROUP BY client_id, symbol, holding_period
)
