-- uses: flags
alerts AS (
    SELECT f.event_id, l."timestamp", l.symbol, l.quantity, l.price_usd, l.notional_usd,
        f.anomaly_score, f.is_anomaly,
        ROW_NUMBER() OVER (ORDER BY f.anomaly_score DESC, f.event_id) AS rank
    FROM flags f JOIN labelled l ON l.event_id = f.event_id
    WHERE f.flagged
)
