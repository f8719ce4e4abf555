confirmation_lines AS (
    SELECT feed_file, line_no, line, received_at FROM main.confirmation_lines
    UNION ALL
    SELECT feed_file || chr(1), line_no, line, received_at FROM main.late_confirmation_lines
)
