-- uses: typed
best AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *,
            COUNT(*) OVER (PARTITION BY source, event_id) AS copies,
            ROW_NUMBER() OVER (
                PARTITION BY source, event_id
                ORDER BY valid DESC, received_at DESC,
                    "timestamp" NULLS FIRST, symbol NULLS FIRST, side NULLS FIRST,
                    quantity NULLS FIRST, price_usd NULLS FIRST, counterparty NULLS FIRST,
                    chain_or_broker NULLS FIRST, settlement_ref NULLS FIRST,
                    client_id NULLS FIRST, extraction_confidence NULLS FIRST
            ) AS rn
        FROM typed
    )
    WHERE rn = 1
)
