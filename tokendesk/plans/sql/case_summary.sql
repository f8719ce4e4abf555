-- uses: workflow_summary
SELECT * FROM workflow_summary
