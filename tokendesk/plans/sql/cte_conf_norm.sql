-- uses: conf_extracted
conf_norm AS (
    SELECT
        'broker_statement' AS source,
        printf('BRK%08d', x.line_no + o.off) AS event_id,
        x.settle_date AS "timestamp",
        x.symbol, x.side, x.quantity, x.price_usd, x.client_id,
        CAST(NULL AS VARCHAR) AS counterparty,
        x.broker AS chain_or_broker,
        x.ref AS settlement_ref,
        CAST(0.97 AS DOUBLE) AS extraction_confidence,
        x.received_at
    FROM conf_extracted x
    JOIN (
        SELECT feed_file,
            COALESCE(SUM(n) OVER (ORDER BY feed_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
        FROM (SELECT feed_file, COUNT(*) AS n FROM confirmation_lines GROUP BY feed_file)
    ) o USING (feed_file)
    WHERE x.matched
)
