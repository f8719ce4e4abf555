-- uses: alerts
SELECT event_id, "timestamp", symbol, quantity, price_usd, notional_usd, anomaly_score, is_anomaly,
       CAST(rank AS BIGINT) AS rank
FROM alerts
