-- uses: report
fpna_summary AS (
    SELECT CAST(COUNT(DISTINCT trade_month) AS BIGINT) AS months_covered,
           CAST(COUNT(DISTINCT asset_class) AS BIGINT) AS asset_classes,
           SUM(gross_volume_usd) AS total_gross_volume_usd,
           CAST(COUNT(*) FILTER (WHERE variance_flag) AS BIGINT) AS months_flagged_over_5pct_variance,
           CASE WHEN COUNT(*) > 0
                THEN round_even(CAST(COUNT(*) FILTER (WHERE variance_flag) AS DOUBLE) / COUNT(*), 4) END
               AS pct_month_asset_rows_flagged
    FROM report
)
