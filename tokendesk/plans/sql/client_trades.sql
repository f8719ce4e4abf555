-- uses: trades
SELECT * FROM trades
