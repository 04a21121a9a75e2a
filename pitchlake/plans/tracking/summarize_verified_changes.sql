-- Per column, the differences between each game's first unverified and first verified file.
WITH fields AS MATERIALIZED (
    SELECT file_key, pitch_number, field, coalesce((number + 0)::VARCHAR, value) AS value
    FROM {{record_fields}}
    WHERE file_kind = 'pitch' AND reason IS NULL
),
firsts AS (
    SELECT file_key, (name_date, ballpark_name, daily_game_number) AS game, verified
    FROM {{classify_tracking_files}} JOIN tracking_files USING (file_key) SEMI JOIN fields USING (file_key)
    QUALIFY row_number() OVER (PARTITION BY game, verified ORDER BY arrived_at, file_key) = 1
),
pairs AS (
    SELECT field, max(value) FILTER (NOT verified) AS before, max(value) FILTER (verified) AS after
    FROM fields JOIN firsts USING (file_key)
    GROUP BY game, pitch_number, field
    HAVING count(*) = 2
)
SELECT
    field AS column_name,
    count(pairs.field) AS compared,
    count(*) FILTER (before <> after) AS changed,
    count(after) FILTER (before IS NULL) AS filled,
    count(before) FILTER (after IS NULL) AS cleared
FROM {{needed_headers}} LEFT JOIN pairs USING (field)
WHERE file_kind = 'pitch' AND field_order IS NOT NULL AND field <> 'pitch_number'
GROUP BY ALL
