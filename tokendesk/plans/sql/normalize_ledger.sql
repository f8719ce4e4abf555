-- uses: ledger_norm
SELECT * FROM ledger_norm
