-- uses: budget
SELECT * FROM budget
