-- The files directly in the folder of the day before the run.
SELECT
    file_key,
    split_part(file_key, '/', -1) AS file_name,
    strlen(csv_text) AS size_bytes,
    date_trunc('millisecond', arrived_at) AS arrived_at
FROM tracking_files
WHERE regexp_full_match(file_key, '2025/06/30/CSV/[^/]+')
