ledger_norm AS (
    SELECT
        'blockchain_ledger' AS source,
        event_id,
        "timestamp",
        symbol,
        CASE WHEN direction IN ('BUY', 'TRANSFER_IN') THEN 'BUY' ELSE 'SELL' END AS side,
        quantity,
        price_usd,
        CAST(NULL AS VARCHAR) AS client_id,
        CASE WHEN direction IN ('BUY', 'TRANSFER_IN') THEN m_from ELSE m_to END AS counterparty,
        m_chain AS chain_or_broker,
        m_ref AS settlement_ref,
        CAST(1.0 AS DOUBLE) AS extraction_confidence,
        ingested_at AS received_at
    FROM (
        SELECT *,
            json_extract_string(memo, '$.wallet_from') AS m_from,
            json_extract_string(memo, '$.wallet_to') AS m_to,
            json_extract_string(memo, '$.chain') AS m_chain,
            json_extract_string(memo, '$.settlement_ref') AS m_ref
        FROM (
            SELECT *, CASE WHEN json_valid(memo_json) THEN memo_json END AS memo_valid
            FROM ledger_events
        ), LATERAL (SELECT CASE WHEN json_type(memo_valid) = 'OBJECT' THEN memo_valid END AS memo)
    )
)
