-- uses: run_metrics
SELECT kpi, CAST(kpi_order AS INTEGER) AS kpi_order, value
FROM (
    SELECT 'gross_volume' AS kpi, 1 AS kpi_order, CASE WHEN abs(fpna.total_gross_volume_usd) >= 1000000
                THEN '$' || format('{:,.1f}', CAST(round_even(CAST(fpna.total_gross_volume_usd AS DECIMAL(38, 6)) / 1000000, 1) AS DOUBLE)) || 'M'
              WHEN abs(fpna.total_gross_volume_usd) >= 1000
                THEN '$' || format('{:,.0f}', CAST(round_even(CAST(fpna.total_gross_volume_usd AS DECIMAL(38, 6)) / 1000, 0) AS DOUBLE)) || 'K'
              ELSE '$' || format('{:,.0f}', CAST(round_even(CAST(fpna.total_gross_volume_usd AS DECIMAL(38, 6)), 0) AS DOUBLE)) END AS value FROM run_metrics
    UNION ALL
    SELECT 'est_tax_liability', 2, CASE WHEN abs(tax.total_estimated_tax_liability_usd) >= 1000000
                THEN '$' || format('{:,.1f}', CAST(round_even(CAST(tax.total_estimated_tax_liability_usd AS DECIMAL(38, 6)) / 1000000, 1) AS DOUBLE)) || 'M'
              WHEN abs(tax.total_estimated_tax_liability_usd) >= 1000
                THEN '$' || format('{:,.0f}', CAST(round_even(CAST(tax.total_estimated_tax_liability_usd AS DECIMAL(38, 6)) / 1000, 0) AS DOUBLE)) || 'K'
              ELSE '$' || format('{:,.0f}', CAST(round_even(CAST(tax.total_estimated_tax_liability_usd AS DECIMAL(38, 6)), 0) AS DOUBLE)) END FROM run_metrics
    UNION ALL
    SELECT 'data_quality_pass_rate', 3,
        format('{:,.1f}', CAST(round_even(CAST(etl.data_quality_pass_rate AS DECIMAL(38, 10)) * 100, 1) AS DOUBLE)) || '%'
    FROM run_metrics
    UNION ALL
    SELECT 'alerts_flagged', 4, CAST(aml.n_flagged AS VARCHAR) FROM run_metrics
    UNION ALL
    SELECT 'cases_escalated', 5, CAST(workflow.escalated_to_compliance AS VARCHAR) FROM run_metrics
)
