-- uses: flash
SELECT * FROM flash
