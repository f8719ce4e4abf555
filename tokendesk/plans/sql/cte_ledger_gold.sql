-- uses: gold
ledger_gold AS (
    SELECT * FROM gold WHERE source = 'blockchain_ledger'
)
