conf_extracted AS (
    SELECT
        feed_file, line_no, line, received_at, layout,
        layout IS NOT NULL AS matched,
        CASE WHEN layout IS NOT NULL THEN 0.97 ELSE 0.0 END AS confidence,
        regexp_replace(CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 1) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 1) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 6) END, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g') AS broker,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 2) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 7) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 2) END AS client_id,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 3) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 3) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 1) END AS side,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 4) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 4) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 4) END AS quantity,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 5) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 2) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 3) END AS symbol,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 6) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 5) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 5) END AS price_usd,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 7) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 6) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 8) END AS settle_date,
        CASE layout WHEN 1 THEN regexp_extract(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)', 8) WHEN 2 THEN regexp_extract(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)', 8) WHEN 3 THEN regexp_extract(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)', 7) END AS ref
    FROM (
        SELECT *,
            CASE WHEN regexp_matches(s, '^CONFIRM ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+): client (CL-\p{Nd}+) (BUY|SELL) ([\p{Nd}.]+) units ([\pL\pM\p{Nd}\p{Pc}-]+) @ ([\p{Nd}.]+) USD settle ([\p{Nd}-]+) ref#([\pL\pM\p{Nd}\p{Pc}-]+)') THEN 1
                 WHEN regexp_matches(s, '^([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+) TRADE CONF - ([\pL\pM\p{Nd}\p{Pc}-]+) (BUY|SELL) qty=([\p{Nd}.]+) px=([\p{Nd}.]+) settlement_date=([\p{Nd}-]+) client_id=(CL-\p{Nd}+) ref=([\pL\pM\p{Nd}\p{Pc}-]+)') THEN 2
                 WHEN regexp_matches(s, '^Trade advice: (BUY|SELL) order for (CL-\p{Nd}+), ([\pL\pM\p{Nd}\p{Pc}-]+), quantity ([\p{Nd}.]+), price ([\p{Nd}.]+), broker ([\pL\pM\p{Nd}\p{Pc}\s\v\pZ\x{85}]+), ref ([\pL\pM\p{Nd}\p{Pc}-]+), settles ([\p{Nd}-]+)') THEN 3 END AS layout
        FROM (
            SELECT feed_file, line_no, line, received_at,
                regexp_replace(line, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g') AS s
            FROM confirmation_lines
        )
    )
)
