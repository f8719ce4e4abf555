-- uses: fifo
SELECT * FROM fifo
