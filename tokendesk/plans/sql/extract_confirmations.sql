-- uses: conf_extracted
SELECT feed_file, line_no, matched, layout, confidence, broker, client_id, side, quantity, symbol,
       price_usd, settle_date, ref
FROM conf_extracted
