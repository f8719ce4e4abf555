-- uses: flags
SELECT event_id, anomaly_score, flagged FROM flags
