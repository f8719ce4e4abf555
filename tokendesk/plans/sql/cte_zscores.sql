-- uses: ledger_gold
zscores AS (
    SELECT event_id, symbol,
        CASE WHEN COUNT(*) OVER s > 1 THEN (q - AVG(q) OVER s) / (STDDEV_SAMP(q) OVER s + 1e-9) END AS z_qty,
        CASE WHEN COUNT(*) OVER s > 1 THEN (p - AVG(p) OVER s) / (STDDEV_SAMP(p) OVER s + 1e-9) END AS z_price
    FROM (SELECT event_id, symbol, CAST(quantity AS DOUBLE) AS q, CAST(price_usd AS DOUBLE) AS p FROM ledger_gold)
    WINDOW s AS (PARTITION BY symbol)
)
