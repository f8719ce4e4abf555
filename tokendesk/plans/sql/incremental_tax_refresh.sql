-- uses: lots
SELECT * FROM lots
