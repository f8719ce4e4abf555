-- uses: staging
SELECT holding_period, round_even(SUM(est_tax_liability_usd), 0) AS est_tax_liability_usd
FROM staging GROUP BY holding_period
