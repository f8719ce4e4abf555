-- uses: alerts
SELECT printf('CASE-%05d', rank - 1) AS case_id, event_id, anomaly_score, "timestamp" AS opened_at,
       'DETECTED' AS state
FROM alerts
