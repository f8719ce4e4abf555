SELECT case_id, state, round_even(SUM(spent) / 3600000000.0, 2) AS hours, ANY_VALUE(limit_hours) AS limit_hours,
    COALESCE(SUM(spent) > ANY_VALUE(limit_hours) * 3600000000, false) AS breached, BOOL_OR(is_last) AS is_current
FROM (
    SELECT case_id, state,
        CASE state WHEN 'DETECTED' THEN 1 WHEN 'ASSIGNED' THEN 4 WHEN 'UNDER_REVIEW' THEN 24 END AS limit_hours,
        COALESCE(epoch_us(LEAD(changed_at) OVER w) - epoch_us(changed_at), 0) AS spent,
        LEAD(changed_at) OVER w IS NULL AS is_last
    FROM case_events
    WINDOW w AS (PARTITION BY case_id ORDER BY changed_at,
        list_position(['DETECTED', 'ASSIGNED', 'UNDER_REVIEW', 'CLEARED', 'ESCALATED'], state))
)
GROUP BY case_id, state
