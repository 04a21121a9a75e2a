-- The non-null parameters of each logged request.
WITH requests AS (
    SELECT DISTINCT request_id, endpoint, try_cast(params AS JSON) AS params FROM search_requests
)
SELECT request_id, endpoint, key AS name, value ->> '$' AS value, type = 'VARCHAR' AS is_text
FROM requests, json_each(params)
WHERE json_type(params) = 'OBJECT' AND type <> 'NULL'
