-- The stored games, verified by any verified pitch file, and the games that only files have.
WITH seen AS (
    SELECT
        stored_game_id, home_team_id, visiting_team_id, game_date, daily_game_number,
        arg_min(ballpark_id, turn) AS ballpark_id,
        bool_or(file_kind = 'pitch' AND verified) AS verified
    FROM {{file_decisions}}
    WHERE decision <> 'reject'
    GROUP BY ALL
)
SELECT * FROM seen WHERE stored_game_id IS NULL
UNION ALL
SELECT
    game_id, home_team_id, visiting_team_id, game_date, daily_game_number, ballpark_id,
    verified OR EXISTS (FROM seen WHERE stored_game_id = game_id AND seen.verified)
FROM games
