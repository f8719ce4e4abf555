-- uses: maker_feed, fifo
SELECT * FROM fifo
