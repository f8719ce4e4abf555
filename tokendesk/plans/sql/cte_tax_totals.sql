-- uses: staging
tax_totals AS (
    SELECT
        (SELECT CAST(COUNT(DISTINCT client_id) AS BIGINT) FROM staging) AS clients_processed,
        (SELECT CAST(COUNT(*) AS BIGINT) FROM lots) AS realized_lots,
        (SELECT CAST(COUNT(*) FILTER (WHERE wash_sale_flag) AS BIGINT) FROM lots) AS wash_sale_flagged_lots,
        (SELECT COALESCE(SUM(net_gain_loss_usd), 0) FROM staging) AS total_net_gain_loss_usd,
        (SELECT COALESCE(SUM(est_tax_liability_usd), 0.0) FROM staging) AS total_estimated_tax_liability_usd,
        (SELECT COALESCE(SUM(disallowed_wash_sale_loss_usd), 0) FROM staging) AS total_disallowed_wash_sale_loss_usd
)
