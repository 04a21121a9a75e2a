-- The headers that files lack or have beyond need.
WITH needed AS (SELECT file_kind, list(header) AS needed FROM {{needed_headers}} GROUP BY ALL),
files AS MATERIALIZED (
    SELECT file_key, file_kind, arrived_at, headers, needed
    FROM {{classify_tracking_files}}
    JOIN needed USING (file_kind)
    JOIN {{file_summaries}} USING (file_key)
    JOIN tracking_files USING (file_key)
),
has AS (SELECT file_key, unnest(headers) AS header FROM files),
needs AS (SELECT file_key, unnest(needed) AS header FROM files),
problems AS (
    SELECT *, 'missing' AS problem FROM (FROM needs EXCEPT FROM has)
    UNION ALL
    SELECT *, 'extra' FROM (FROM has EXCEPT FROM needs)
)
SELECT
    file_kind, header, problem,
    count(*) AS file_count,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM problems JOIN files USING (file_key)
GROUP BY ALL
