-- Each file's headers, the teams of its first record and its first date cell that is not blank.
WITH cells AS MATERIALIZED {{csv_cells}},
slots AS (
    SELECT file_key, cell AS header, min(slot) AS slot FROM cells WHERE record_number = 0 GROUP BY ALL
)
SELECT
    file_key,
    coalesce(list(cell) FILTER (record_number = 0 AND cell IS NOT NULL), []) AS headers,
    max(cell[:3]) FILTER (record_number = 1 AND header = 'HomeTeam') AS home_code,
    max(cell[:3]) FILTER (record_number = 1 AND header = 'AwayTeam') AS away_code,
    arg_min(trim(cell, ' '), record_number) FILTER (
        record_number > 0 AND header = 'Date' AND lower(trim(cell, ' ')) NOT IN ('', 'nan')
    ) AS date_cell
FROM tracking_files LEFT JOIN (cells JOIN slots USING (file_key, slot)) USING (file_key)
GROUP BY file_key
