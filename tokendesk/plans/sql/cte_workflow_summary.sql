-- uses: case_log
workflow_summary AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS total_cases_opened,
        CAST(COUNT(*) FILTER (WHERE final_state = 'ESCALATED') AS BIGINT) AS escalated_to_compliance,
        CAST(COUNT(*) FILTER (WHERE final_state = 'CLEARED') AS BIGINT) AS cleared,
        CAST(COUNT(*) FILTER (WHERE is_open) AS BIGINT) AS open_cases,
        CAST(COUNT(*) FILTER (WHERE sla_breached) AS BIGINT) AS sla_breaches,
        round_even(AVG(cycle_time_hours), 2) AS avg_cycle_time_hours
    FROM case_log
)
