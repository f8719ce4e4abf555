-- uses: staging
SELECT client_id,
    SUM(total_proceeds_usd) AS total_proceeds_usd,
    SUM(total_cost_basis_usd) AS total_cost_basis_usd,
    SUM(net_gain_loss_usd) AS net_gain_loss_usd,
    SUM(disallowed_wash_sale_loss_usd) AS disallowed_wash_sale_loss_usd,
    SUM(est_tax_liability_usd) AS est_tax_liability_usd,
    CAST(COALESCE(SUM(lot_count) FILTER (WHERE holding_period = 'short_term'), 0) AS BIGINT) AS short_term_lots,
    CAST(COALESCE(SUM(lot_count) FILTER (WHERE holding_period = 'long_term'), 0) AS BIGINT) AS long_term_lots,
    CAST(COUNT(DISTINCT symbol) AS BIGINT) AS symbols
FROM staging GROUP BY client_id
