-- uses: conf_norm
SELECT * FROM conf_norm
