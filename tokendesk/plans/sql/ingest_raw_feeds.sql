-- uses: normalized
SELECT * FROM normalized
