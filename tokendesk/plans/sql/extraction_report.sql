-- uses: conf_extracted
SELECT total_lines, blank_lines, matched_lines, unmatched_lines, ledger_rows,
       ledger_rows + matched_lines AS normalized_records,
       CASE WHEN matched_lines + unmatched_lines > 0
            THEN round_even(CAST(matched_lines AS DOUBLE) / (matched_lines + unmatched_lines), 4) END AS match_rate
FROM (
    SELECT
        CAST(COUNT(*) AS BIGINT) AS total_lines,
        CAST(COUNT(*) FILTER (WHERE blank) AS BIGINT) AS blank_lines,
        CAST(COUNT(*) FILTER (WHERE matched) AS BIGINT) AS matched_lines,
        CAST(COUNT(*) FILTER (WHERE NOT matched AND NOT blank) AS BIGINT) AS unmatched_lines,
        (SELECT CAST(COUNT(*) AS BIGINT) FROM ledger_events) AS ledger_rows
    FROM (
        SELECT matched,
            COALESCE(regexp_replace(line, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g') = '', true) AS blank
        FROM conf_extracted
    )
)
