-- uses: gold
SELECT * FROM gold
