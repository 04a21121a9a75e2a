-- Page 1 of the saved player search.
SELECT
    row_number() OVER (ORDER BY player_name, player_id) AS place,
    player_id, player_name, player_pitching_handedness, player_batting_handedness, team_name,
    count(*) OVER () AS total,
    ceil(total / 20)::BIGINT AS pages
FROM players LEFT JOIN teams USING (team_id)
WHERE player_name LIKE '%e%,%' AND player_batting_handedness = 'Right'
QUALIFY place <= 20
