-- uses: flags
auc_summary AS (
    SELECT CASE WHEN SUM(p) > 0 AND SUM(n) > 0
                THEN round_even(SUM(p * (n_below + n / 2.0)) / (SUM(p) * SUM(n)), 4) END AS roc_auc
    FROM (
        SELECT anomaly_score, p, n,
            COALESCE(SUM(n) OVER (ORDER BY anomaly_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_below
        FROM (
            SELECT anomaly_score,
                CAST(COUNT(*) FILTER (WHERE is_anomaly = 1) AS DOUBLE) AS p,
                CAST(COUNT(*) FILTER (WHERE is_anomaly <> 1) AS DOUBLE) AS n
            FROM flags GROUP BY anomaly_score
        )
    )
)
