-- uses: conf_extracted
SELECT feed_file, line_no, line, received_at
FROM conf_extracted
WHERE NOT matched
  AND regexp_replace(line, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g') <> ''
