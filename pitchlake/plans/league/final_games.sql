-- The scoreboard games that count towards the standings.
SELECT *, year(game_date)::INTEGER AS season
FROM {{update_scoreboard}}
WHERE game_status = 'FINAL'
    AND game_date IS NOT NULL
    AND home_team_score IS NOT NULL
    AND visiting_team_score IS NOT NULL
    AND home_team_name <> visiting_team_name
