-- uses: classified
SELECT * FROM classified
