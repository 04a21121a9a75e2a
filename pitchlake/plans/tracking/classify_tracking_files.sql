-- What each file's name says.
WITH parts AS (
    SELECT file_key, regexp_extract(
        string_split(file_key, '/')[-1],
        '(?s)^(\d{8})-(.+)-(\d\d?)(_unverified)?(_playerpositioning_FHC)?\.csv$',
        ['day', 'ballpark', 'number', 'unverified', 'positioning']
    ) AS part
    FROM tracking_files
),
proper AS (
    SELECT
        file_key,
        if(part.positioning = '', 'pitch', 'positioning') AS file_kind,
        try_strptime(part.day, '%Y%m%d')::DATE AS name_date,
        part.ballpark AS ballpark_name,
        try_cast(part.number AS INTEGER) AS daily_game_number,
        part.unverified = '' AS verified
    FROM parts
    WHERE year(name_date) > 0
)
SELECT file_key, coalesce(file_kind, 'other') AS file_kind, proper.* EXCLUDE (file_key, file_kind)
FROM tracking_files LEFT JOIN proper USING (file_key)
