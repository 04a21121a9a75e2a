-- The copies and distinct versions of each pitch. Columns 49 and on are the numeric readings.
WITH cells AS (SELECT game_id, pitch_number, [UNPACK(COLUMNS(*)::VARCHAR)] AS cell FROM pitches)
SELECT
    game_id,
    pitch_number,
    count(*) AS copies,
    count(DISTINCT (cell[:48], [nullif(reading::DOUBLE, 'NaN') FOR reading IN cell[49:]])) AS versions,
    CASE
        WHEN game_id IS NULL OR pitch_number IS NULL THEN 'keyless'
        WHEN versions > 1 THEN 'conflict'
        ELSE 'kept'
    END AS fate
FROM cells
GROUP BY game_id, pitch_number
