-- uses: realized
SELECT * FROM realized
