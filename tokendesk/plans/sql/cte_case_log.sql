case_log AS (
    SELECT s.case_id, s.event_id, a.reviewer, l.final_state,
        NOT COALESCE(l.final_state IN ('ESCALATED', 'CLEARED'), false) AS is_open,
        s.opened_at, s.last_changed_at,
        round_even((epoch_us(s.last_changed_at) - epoch_us(s.opened_at)) / 3600000000.0, 2) AS cycle_time_hours,
        (epoch_us(s.last_changed_at) - epoch_us(s.opened_at)) / 3600000000.0 > 29 AS sla_breached
    FROM (
        SELECT case_id, MIN(alert_event_id) AS event_id, MIN(changed_at) AS opened_at,
               MAX(changed_at) AS last_changed_at
        FROM case_events GROUP BY case_id
    ) s
    JOIN (
        SELECT case_id, state AS final_state FROM (
            SELECT case_id, state, ROW_NUMBER() OVER (
                PARTITION BY case_id ORDER BY changed_at DESC,
                    CASE state WHEN 'DETECTED' THEN 1 WHEN 'ASSIGNED' THEN 2 WHEN 'UNDER_REVIEW' THEN 3
                               WHEN 'CLEARED' THEN 4 WHEN 'ESCALATED' THEN 5 ELSE 0 END DESC) AS rn
            FROM case_events
        ) WHERE rn = 1
    ) l USING (case_id)
    LEFT JOIN (
        SELECT case_id, reviewer FROM (
            SELECT case_id, reviewer,
                ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY changed_at DESC, reviewer ASC NULLS FIRST) AS rn
            FROM case_events WHERE state = 'ASSIGNED'
        ) WHERE rn = 1
    ) a USING (case_id)
)
