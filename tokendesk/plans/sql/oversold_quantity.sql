-- uses: positions
SELECT client_id, symbol, CAST(SUM(d - d_prev) AS DECIMAL(18, 6)) AS unmatched_quantity,
    CAST(COUNT(*) AS BIGINT) AS unmatched_sells
FROM positions
WHERE side <> 'BUY' AND d > d_prev
GROUP BY client_id, symbol
