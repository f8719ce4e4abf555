-- uses: case_log
SELECT final_state, cases, labelled_anomalies,
       round_even(CAST(labelled_anomalies AS DOUBLE) / cases, 4) AS anomaly_share
FROM (
    SELECT c.final_state, CAST(COUNT(*) AS BIGINT) AS cases,
        CAST(COUNT(*) FILTER (WHERE COALESCE(l.is_anomaly, 0) = 1) AS BIGINT) AS labelled_anomalies
    FROM case_log c LEFT JOIN ledger_labels l ON l.event_id = c.event_id
    GROUP BY c.final_state
)
