-- The first of each positioning file's four candidate pitch files that has landed.
WITH candidates AS (
    SELECT
        file_key,
        candidate,
        strftime(name_date + days_later, '%Y/%m/%d/CSV/') || regexp_replace(
            string_split(file_key, '/')[-1], '(_unverified)?_playerpositioning_FHC\.csv$', ending
        ) AS sibling_key
    FROM {{classify_tracking_files}},
        (VALUES (1, 0, '.csv'), (2, 0, '_unverified.csv'), (3, 1, '.csv'), (4, 1, '_unverified.csv'))
            AS choices(candidate, days_later, ending)
    WHERE file_kind = 'positioning'
),
found AS (
    SELECT candidates.file_key, sibling_key, candidate, home_code, away_code
    FROM candidates JOIN {{file_summaries}} AS sibling ON sibling.file_key = sibling_key
    QUALIFY candidate = min(candidate) OVER (PARTITION BY candidates.file_key)
)
SELECT * FROM (SELECT DISTINCT file_key FROM candidates) LEFT JOIN found USING (file_key)
