-- The pitches of each month of games.
SELECT
    coalesce(strftime(game_date, '%Y-%m'), 'unknown') AS game_month,
    count(*) AS pitch_rows,
    count(DISTINCT game_id) AS game_count,
    min(pitch_date) AS first_pitch_date,
    max(pitch_date) AS last_pitch_date
FROM pitches LEFT JOIN games USING (game_id)
GROUP BY ALL
