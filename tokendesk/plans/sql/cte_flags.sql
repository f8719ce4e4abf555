-- uses: scores, labelled
flags AS (
    SELECT s.event_id, s.score - t.q AS anomaly_score, s.score - t.q > 0 AS flagged,
        CAST(COALESCE(l.is_anomaly, 0) AS INTEGER) AS is_anomaly
    FROM scores s
    CROSS JOIN (SELECT quantile_cont(score, 0.988) AS q FROM scores) t
    LEFT JOIN labelled l ON l.event_id = s.event_id
)
