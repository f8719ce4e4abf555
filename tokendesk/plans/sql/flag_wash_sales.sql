-- uses: washed
SELECT * FROM washed
