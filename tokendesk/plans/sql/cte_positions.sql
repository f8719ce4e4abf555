-- uses: trades
positions AS (
    SELECT *,
        COALESCE(LAG(e) OVER w, 0) AS e_prev,
        COALESCE(LAG(d) OVER w, 0) AS d_prev
    FROM (
        SELECT *, s - d AS e
        FROM (
            SELECT *, greatest(0, MAX(s - b) OVER (w ROWS UNBOUNDED PRECEDING)) AS d
            FROM (
                SELECT *,
                    SUM(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS b,
                    SUM(CASE WHEN side = 'BUY' THEN 0 ELSE quantity END) OVER (w ROWS UNBOUNDED PRECEDING) AS s
                FROM trades
                WINDOW w AS (PARTITION BY client_id, symbol ORDER BY "timestamp", event_id)
            )
            WINDOW w AS (PARTITION BY client_id, symbol ORDER BY "timestamp", event_id)
        )
    )
    WINDOW w AS (PARTITION BY client_id, symbol ORDER BY "timestamp", event_id)
)
