SELECT event_id, problem, ingested_at, memo_json
FROM (
    SELECT event_id, ingested_at, memo_json,
        CASE
            WHEN memo_json IS NULL THEN 'missing'
            WHEN memo IS NULL THEN 'unparseable'
            WHEN json_extract_string(memo, '$.wallet_from') IS NULL
              OR json_extract_string(memo, '$.wallet_to') IS NULL
              OR json_extract_string(memo, '$.chain') IS NULL
              OR json_extract_string(memo, '$.settlement_ref') IS NULL THEN 'incomplete'
        END AS problem
    FROM (
        SELECT *, CASE WHEN json_valid(memo_json) THEN memo_json END AS memo_valid FROM ledger_events
    ), LATERAL (SELECT CASE WHEN json_type(memo_valid) = 'OBJECT' THEN memo_valid END AS memo)
)
WHERE problem IS NOT NULL
