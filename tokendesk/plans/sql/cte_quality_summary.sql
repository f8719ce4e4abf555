-- uses: best
quality_summary AS (
    SELECT rows_ingested, rows_ingested - keys AS duplicate_rows_dropped, rows_rejected_quality_gate,
           rows_loaded_gold,
           CASE WHEN rows_ingested > 0 THEN round_even(CAST(rows_loaded_gold AS DOUBLE) / rows_ingested, 4) END
               AS data_quality_pass_rate
    FROM (
        SELECT CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows_ingested,
               CAST(COUNT(*) AS BIGINT) AS keys,
               CAST(COUNT(*) FILTER (WHERE NOT valid) AS BIGINT) AS rows_rejected_quality_gate,
               CAST(COUNT(*) FILTER (WHERE valid) AS BIGINT) AS rows_loaded_gold
        FROM best
    )
)
