-- uses: case_log
SELECT case_id, final_state, opened_at, last_changed_at, cycle_time_hours FROM case_log WHERE sla_breached
