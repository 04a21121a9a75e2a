-- The careers of the names that occur on several teams.
WITH roles AS (
    SELECT pitcher_id AS player_id, 'thrown' AS role, pitch_date FROM pitches
    UNION ALL
    SELECT batter_id, 'seen', pitch_date FROM pitches
)
SELECT
    name_key,
    count(DISTINCT player_id) AS player_rows,
    count(DISTINCT team_id) AS team_count,
    count(*) FILTER (role = 'thrown') AS pitches_thrown,
    count(*) FILTER (role = 'seen') AS pitches_seen,
    min(pitch_date) AS first_date,
    max(pitch_date) AS last_date
FROM {{player_name_keys}} LEFT JOIN roles USING (player_id)
GROUP BY ALL
HAVING team_count >= 2
