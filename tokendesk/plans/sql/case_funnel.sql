SELECT s.stage, s.stage_order, CAST(COALESCE(c.cases, 0) AS BIGINT) AS cases
FROM (VALUES ('DETECTED', 1), ('ASSIGNED', 2), ('UNDER_REVIEW', 3), ('CLEARED', 4), ('ESCALATED', 5))
    AS s(stage, stage_order)
LEFT JOIN (SELECT state, COUNT(DISTINCT case_id) AS cases FROM case_events GROUP BY state) c
    ON c.state = s.stage
