-- uses: zscores
scores AS (
    SELECT event_id, round_even(COALESCE(abs(z_qty), 0) + COALESCE(abs(z_price), 0), 6) AS score
    FROM zscores
)
