-- uses: zscores
SELECT * FROM zscores
