-- uses: case_log
SELECT reviewer, cases, CAST(ROW_NUMBER() OVER (ORDER BY cases DESC, reviewer) AS INTEGER) AS rank
FROM (SELECT reviewer, CAST(COUNT(*) AS BIGINT) AS cases FROM case_log WHERE reviewer IS NOT NULL GROUP BY reviewer)
