-- uses: case_log
SELECT * FROM case_log
