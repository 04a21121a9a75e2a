-- The landed files whose last listed size, seen after they landed, is not their first.
SELECT
    file_key,
    first(size_bytes ORDER BY listed_at, size_bytes) AS first_size_bytes,
    last(size_bytes ORDER BY listed_at, size_bytes) AS last_size_bytes,
    max(listed_at) AS last_listed_at,
    arrived_at
FROM vendor_files JOIN tracking_files ON '/v3/' || file_key = folder || '/' || file_name
WHERE size_bytes IS NOT NULL
GROUP BY file_key, arrived_at
HAVING first_size_bytes <> last_size_bytes AND last_listed_at > arrived_at
