-- uses: classified, report
SELECT trade_month, asset_class, symbol, actual_usd, symbol_budget_usd,
    CAST(actual_usd AS DOUBLE) - symbol_budget_usd AS contribution_usd,
    ROW_NUMBER() OVER (
        PARTITION BY trade_month, asset_class
        ORDER BY abs(CAST(actual_usd AS DOUBLE) - symbol_budget_usd) DESC, symbol NULLS FIRST) AS driver_rank
FROM (
    SELECT m.trade_month, m.asset_class, c.symbol,
        CAST(COALESCE(SUM(c.notional_usd) FILTER (c.trade_month = m.trade_month), 0) AS DECIMAL(38, 12)) AS actual_usd,
        CAST(COALESCE(SUM(c.notional_usd) FILTER (c.trade_month < m.trade_month), 0) AS DOUBLE)
            * 1.02 / any_value(m.months) AS symbol_budget_usd
    FROM (
        SELECT *, COUNT(*) OVER w AS months, COALESCE(MIN(trade_month) OVER w, trade_month) AS first_month
        FROM report
        WINDOW w AS (PARTITION BY asset_class ORDER BY trade_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    ) m
    JOIN classified c ON c.asset_class = m.asset_class AND c.trade_month BETWEEN m.first_month AND m.trade_month
    WHERE m.variance_flag
    GROUP BY m.trade_month, m.asset_class, c.symbol
)
