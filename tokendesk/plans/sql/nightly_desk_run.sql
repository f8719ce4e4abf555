-- uses: run_metrics
SELECT * FROM run_metrics
