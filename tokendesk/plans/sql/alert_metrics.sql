-- uses: alert_summary
SELECT * FROM alert_summary
