-- Each final game with the stored games of the same date and team names.
WITH stored AS (
    SELECT
        game_date,
        home.team_name AS home_team_name,
        visiting.team_name AS visiting_team_name,
        verified,
        EXISTS (FROM pitches WHERE game_id = games.game_id) AS tracked
    FROM games
    JOIN teams AS home ON home.team_id = home_team_id
    JOIN teams AS visiting ON visiting.team_id = visiting_team_id
)
SELECT
    game_id AS feed_game_id, game_date, home_team_name, visiting_team_name,
    count(tracked) AS matched_games,
    CASE
        WHEN bool_or(tracked AND verified) THEN 'verified'
        WHEN bool_or(tracked) THEN 'unverified'
        WHEN matched_games > 0 THEN 'no_pitches'
        ELSE 'untracked'
    END AS coverage
FROM {{final_games}} LEFT JOIN stored USING (game_date, home_team_name, visiting_team_name)
GROUP BY game_id, game_date, home_team_name, visiting_team_name
