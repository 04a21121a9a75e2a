-- The records that cannot be loaded.
SELECT DISTINCT file_key, record_number, reason, bad_headers
FROM {{record_fields}}
WHERE reason IS NOT NULL
