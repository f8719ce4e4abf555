-- uses: auc_summary
SELECT * FROM auc_summary
