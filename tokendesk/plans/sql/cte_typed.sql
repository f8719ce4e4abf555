-- uses: normalized
typed AS (
    SELECT *,
        COALESCE(t_quantity > 0 AND t_price_usd > 0 AND t_timestamp IS NOT NULL, false) AS valid
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]{1,6})?')
                 THEN TRY_CAST(quantity AS DECIMAL(18, 6)) END AS t_quantity,
            CASE WHEN regexp_full_match(price_usd, '-?[0-9]+(\.[0-9]{1,6})?')
                 THEN TRY_CAST(price_usd AS DECIMAL(18, 6)) END AS t_price_usd,
            CASE WHEN regexp_full_match("timestamp",
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                      AND (length("timestamp") = 10 OR (
                          CAST(substr("timestamp", 12, 2) AS INTEGER) <= 23
                          AND CAST(substr("timestamp", 15, 2) AS INTEGER) <= 59
                          AND CAST(substr("timestamp", 18, 2) AS INTEGER) <= 59))
                 THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS t_timestamp
        FROM normalized
    )
)
