-- uses: case_log
SELECT reviewer,
    CAST(COUNT(*) FILTER (WHERE NOT is_open) AS BIGINT) AS closed_cases,
    CAST(COUNT(*) FILTER (WHERE NOT is_open AND sla_breached) AS BIGINT) AS sla_breaches,
    CASE WHEN COUNT(*) FILTER (WHERE NOT is_open) > 0
         THEN round_even(CAST(COUNT(*) FILTER (WHERE NOT is_open AND sla_breached) AS DOUBLE)
                         / COUNT(*) FILTER (WHERE NOT is_open), 4) END AS breach_share,
    round_even(AVG(cycle_time_hours) FILTER (WHERE NOT is_open), 2) AS avg_cycle_time_hours,
    CAST(COUNT(*) FILTER (WHERE is_open) AS BIGINT) AS open_cases
FROM case_log WHERE reviewer IS NOT NULL GROUP BY reviewer
