-- uses: gold, trades
statement_months AS (
    SELECT client_id, symbol, trade_month
    FROM (SELECT DISTINCT trade_month FROM gold)
    JOIN (SELECT client_id, symbol, MIN(strftime("timestamp", '%Y-%m')) AS first_month FROM trades GROUP BY ALL)
      ON trade_month >= first_month
)
