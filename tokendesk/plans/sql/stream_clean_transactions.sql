-- uses: gold
SELECT * FROM gold WHERE source = 'blockchain_ledger'
