-- Each row's survivor among those of its natural key, and the references that it ends up with.
WITH team_groups AS (
    SELECT *, min(team_id) OVER twins AS survivor, count(*) OVER twins AS size
    FROM teams WINDOW twins AS (PARTITION BY team_code, if(team_code IS NULL, team_id, ''))
),
park_groups AS (
    SELECT *, min(ballpark_id) OVER twins AS survivor, count(*) OVER twins AS size
    FROM ballparks WINDOW twins AS (PARTITION BY ballpark_name, if(ballpark_name IS NULL, ballpark_id, ''))
),
game_groups AS (
    SELECT games.*, min(game_id) OVER twins AS survivor, count(*) OVER twins AS size
    FROM games
    LEFT JOIN team_groups home ON home.team_id = home_team_id
    LEFT JOIN team_groups away ON away.team_id = visiting_team_id
    WINDOW twins AS (
        PARTITION BY
            coalesce(home.survivor, home_team_id), coalesce(away.survivor, visiting_team_id),
            game_date, daily_game_number
    )
),
player_groups AS (
    SELECT players.*, min(player_id) OVER twins AS survivor, count(*) OVER twins AS size
    FROM players LEFT JOIN team_groups team USING (team_id)
    WINDOW twins AS (PARTITION BY player_name, coalesce(team.survivor, team_id), if(team_id IS NULL, player_id, ''))
),
fates(table_name, stored_id, surviving_id, group_size) AS (
    SELECT 'teams', team_id, survivor, size FROM team_groups
    UNION ALL SELECT 'ballparks', ballpark_id, survivor, size FROM park_groups
    UNION ALL SELECT 'games', game_id, survivor, size FROM game_groups
    UNION ALL SELECT 'players', player_id, survivor, size FROM player_groups
),
cells(table_name, stored_id) AS (
    SELECT 'games', game_id FROM pitches
    UNION ALL SELECT 'players', unnest([*COLUMNS('^(pitcher|batter|catcher|.*_player)_id$')]) FROM pitches
    UNION ALL SELECT 'teams', unnest([home_team_id, visiting_team_id]) FROM game_groups WHERE game_id = survivor
    UNION ALL SELECT 'ballparks', ballpark_id FROM game_groups WHERE game_id = survivor
    UNION ALL SELECT 'teams', team_id FROM player_groups WHERE player_id = survivor
    UNION ALL SELECT 'ballparks', home_ballpark_id FROM team_groups WHERE team_id = survivor
    UNION ALL SELECT 'teams', home_team_id FROM park_groups WHERE ballpark_id = survivor
),
counted AS (
    SELECT table_name, surviving_id AS stored_id, count(*) AS reference_count
    FROM cells JOIN fates USING (table_name, stored_id)
    GROUP BY table_name, surviving_id
)
SELECT fates.*, coalesce(reference_count, 0) AS reference_count
FROM fates LEFT JOIN counted USING (table_name, stored_id)
