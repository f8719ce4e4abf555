-- uses: staging
SELECT * FROM staging
