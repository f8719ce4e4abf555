-- uses: quality_summary
SELECT * FROM quality_summary
