-- uses: ledger_gold
trade_counts AS (
    SELECT a.event_id, a.counterparty, a."timestamp",
        CAST(CASE WHEN a.counterparty IS NULL THEN 1 ELSE COUNT(b.event_id) END AS BIGINT) AS client_trade_count_7d
    FROM ledger_gold a
    LEFT JOIN ledger_gold b
      ON a.counterparty = b.counterparty
     AND b."timestamp" > a."timestamp" - INTERVAL 7 DAY
     AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.event_id <= a.event_id))
    GROUP BY a.event_id, a.counterparty, a."timestamp"
)
