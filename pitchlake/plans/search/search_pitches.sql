-- Page 2 of the saved pitch search.
WITH matches AS (
    SELECT
        COLUMNS('^(game_id|pitch_number|pitch_date|pitch_time|local_date_time|.*_id)$'),
        inning, pa_of_inning, pitch_of_pa, outs, balls, strikes, outs_on_play, runs_scored,
        [UNPACK(COLUMNS(*)::VARCHAR)] AS cell
    FROM pitches
    WHERE outs = 0 AND balls = 0 AND pitch_date BETWEEN '2023-02-01' AND '2024-11-30'
),
packed AS (
    SELECT
        * EXCLUDE cell,
        cell[24:47] AS tags,
        cell[48] AS detected_shift,
        nullif(cell[49]::DOUBLE, 'NaN') AS rel_speed,
        [nullif(reading::DOUBLE, 'NaN') FOR reading IN cell[50:]] AS readings
    FROM matches
)
SELECT
    row_number() OVER (ORDER BY pitch_date, pitch_time DESC NULLS FIRST, packed) AS place,
    count(*) OVER () AS total,
    *
FROM packed
QUALIFY place BETWEEN 21 AND 40
