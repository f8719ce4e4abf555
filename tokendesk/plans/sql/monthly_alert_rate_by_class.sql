-- uses: flags, classified
SELECT c.trade_month, c.asset_class, CAST(COUNT(*) AS BIGINT) AS trades,
    CAST(COUNT(*) FILTER (WHERE f.flagged) AS BIGINT) AS alerts,
    CAST(COUNT(*) FILTER (WHERE f.is_anomaly = 1) AS BIGINT) AS labelled_anomalies,
    round_even(CAST(COUNT(*) FILTER (WHERE f.flagged) AS DOUBLE) / COUNT(*), 4) AS alert_rate
FROM flags f JOIN classified c ON c.event_id = f.event_id AND c.source = 'blockchain_ledger'
GROUP BY c.trade_month, c.asset_class
