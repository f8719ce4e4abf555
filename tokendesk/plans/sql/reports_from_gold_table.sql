-- uses: run_metrics
SELECT fpna, tax, aml FROM run_metrics
