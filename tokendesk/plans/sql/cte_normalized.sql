-- uses: ledger_norm, conf_norm
normalized AS (
    SELECT * FROM ledger_norm
    UNION ALL
    SELECT * FROM conf_norm
)
