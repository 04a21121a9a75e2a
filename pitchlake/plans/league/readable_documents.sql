-- The fetches whose body is a JSON object.
SELECT * REPLACE (try_cast(body AS JSON) AS body)
FROM feed_documents
WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
