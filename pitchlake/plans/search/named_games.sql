-- The games whose teams and ballpark are all stored, with their names.
SELECT
    game_id, home.team_name AS home_team_name, visiting.team_name AS visiting_team_name,
    ballpark_name, game_date
FROM games
JOIN ballparks USING (ballpark_id)
JOIN teams AS home ON home.team_id = games.home_team_id
JOIN teams AS visiting ON visiting.team_id = visiting_team_id
