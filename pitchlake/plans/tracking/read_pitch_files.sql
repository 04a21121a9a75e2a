-- The accepted records of pitch files.
WITH records AS (
    SELECT
        file_key,
        record_number,
        map_from_entries(list((field, value)) FILTER (type <> 'DOUBLE')) AS cell,
        list(value ORDER BY field_order) FILTER (type = 'VARCHAR' AND field_order IS NOT NULL) AS texts,
        list(number ORDER BY field_order) FILTER (type = 'DOUBLE') AS numbers
    FROM {{record_fields}}
    WHERE file_kind = 'pitch' AND reason IS NULL
    GROUP BY ALL
)
SELECT
    file_key,
    record_number,
    cell['pitcher'] AS pitcher,
    cell['batter'] AS batter,
    cell['catcher'] AS catcher,
    cell['catcher_team'] AS catcher_team,
    cell['home_team'] AS home_team,
    cell['away_team'] AS away_team,
    cell['pitch_number']::INTEGER AS pitch_number,
    cell['pitch_date']::DATE AS pitch_date,
    cell['pitch_time'] AS pitch_time,
    cell['local_date_time'] AS local_date_time,
    cell['inning']::INTEGER AS inning,
    cell['pa_of_inning']::INTEGER AS pa_of_inning,
    cell['pitch_of_pa']::INTEGER AS pitch_of_pa,
    cell['outs']::INTEGER AS outs,
    cell['balls']::INTEGER AS balls,
    cell['strikes']::INTEGER AS strikes,
    cell['outs_on_play']::INTEGER AS outs_on_play,
    cell['runs_scored']::INTEGER AS runs_scored,
    texts[3:] AS tags,
    numbers[1] AS rel_speed,
    numbers[2:] AS readings
FROM records
