-- The files in the vendor's folder of 2025-06-30 that have not landed.
SELECT
    folder[5:] || '/' || file_name AS file_key,
    min(listed_at) AS first_listed_at,
    max(size_bytes) AS size_bytes
FROM vendor_files
WHERE folder = '/v3/2025/06/30/CSV' AND file_key NOT IN (SELECT file_key FROM tracking_files)
GROUP BY ALL
