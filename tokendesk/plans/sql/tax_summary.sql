-- uses: tax_totals
SELECT * FROM tax_totals
