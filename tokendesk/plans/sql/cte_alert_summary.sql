-- uses: flags
alert_summary AS (
    SELECT round_even(p, 4) AS precision, round_even(r, 4) AS recall,
           round_even(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END, 4) AS f1,
           n_flagged, n_ground_truth_anomalies
    FROM (
        SELECT n_flagged, n_ground_truth_anomalies,
            CASE WHEN n_flagged > 0 THEN CAST(tp AS DOUBLE) / n_flagged ELSE 0 END AS p,
            CASE WHEN n_ground_truth_anomalies > 0 THEN CAST(tp AS DOUBLE) / n_ground_truth_anomalies ELSE 0 END AS r
        FROM (
            SELECT CAST(COUNT(*) FILTER (WHERE flagged) AS BIGINT) AS n_flagged,
                   CAST(COUNT(*) FILTER (WHERE is_anomaly = 1) AS BIGINT) AS n_ground_truth_anomalies,
                   CAST(COUNT(*) FILTER (WHERE flagged AND is_anomaly = 1) AS BIGINT) AS tp
            FROM flags
        )
    )
)
