-- uses: late_feed, conf_norm
SELECT
    rtrim(x.feed_file, chr(1)) AS feed_file, x.line_no,
    CASE WHEN p.off IS NOT NULL THEN printf('BRK%08d', x.line_no + p.off) END AS previous_event_id,
    n.*
FROM conf_extracted x
JOIN (
    SELECT feed_file, COALESCE(SUM(n) OVER (ORDER BY feed_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM (SELECT feed_file, COUNT(*) AS n FROM confirmation_lines GROUP BY feed_file)
) o USING (feed_file)
LEFT JOIN (
    SELECT feed_file, COALESCE(SUM(n) OVER (ORDER BY feed_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM (SELECT feed_file, COUNT(*) AS n FROM main.confirmation_lines GROUP BY feed_file)
) p USING (feed_file)
JOIN conf_norm n ON n.event_id = printf('BRK%08d', x.line_no + o.off)
