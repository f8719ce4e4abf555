-- uses: report
SELECT asset_class, variance_pct_mean,
       CAST(ROW_NUMBER() OVER (ORDER BY variance_pct_mean DESC NULLS LAST, asset_class) AS INTEGER) AS rank
FROM (
    SELECT asset_class, round_even(AVG(variance_pct) * 100.0, 1) AS variance_pct_mean
    FROM report GROUP BY asset_class
)
