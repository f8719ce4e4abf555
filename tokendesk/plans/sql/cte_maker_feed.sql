confirmation_lines AS (
    SELECT feed_file, line_no, line, received_at FROM main.maker_confirmation_lines
)
