-- The files in the vendor's folders of days before 2025-07-01 that have not landed.
SELECT
    folder[5:] || '/' || file_name AS file_key,
    try_strptime(folder, '/v3/%Y/%m/%d/CSV')::DATE AS folder_date,
    (DATE '2025-07-01' - folder_date)::INTEGER AS days_ago,
    min(listed_at) AS first_listed_at,
    count(*) AS listings
FROM vendor_files
WHERE regexp_full_match(folder, '/v3/\d{4}/\d\d/\d\d/CSV')
    AND days_ago > 0
    AND file_key NOT IN (SELECT file_key FROM tracking_files)
GROUP BY ALL
