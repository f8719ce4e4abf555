-- uses: trade_counts
SELECT * FROM trade_counts
