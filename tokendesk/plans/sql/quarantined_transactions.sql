-- uses: best
SELECT source, event_id,
    CASE
        WHEN t_quantity IS NULL OR t_quantity <= 0 THEN 'bad_quantity'
        WHEN t_price_usd IS NULL OR t_price_usd <= 0 THEN 'bad_price'
        ELSE 'bad_timestamp'
    END AS reject_reason,
    quantity AS raw_quantity, price_usd AS raw_price_usd, "timestamp" AS raw_timestamp
FROM best
WHERE NOT valid
