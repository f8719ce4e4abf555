-- uses: best
gold AS (
    SELECT
        source, event_id, t_timestamp AS "timestamp", symbol, side,
        t_quantity AS quantity, t_price_usd AS price_usd, client_id, counterparty,
        chain_or_broker, settlement_ref, extraction_confidence, received_at,
        CAST(t_quantity AS DECIMAL(38, 6)) * t_price_usd AS notional_usd,
        CAST(t_timestamp AS DATE) AS trade_date,
        strftime(t_timestamp, '%Y-%m') AS trade_month
    FROM best
    WHERE valid
)
