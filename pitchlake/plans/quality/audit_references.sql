-- Each id that one table holds of another, looked up there.
WITH held AS (
    SELECT 'pitches' AS table_name, column_name, id
    FROM pitches UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS('_id$')))
    UNION ALL
    SELECT 'games', column_name, id
    FROM games UNPIVOT INCLUDE NULLS (id FOR column_name IN (home_team_id, visiting_team_id, ballpark_id))
    UNION ALL SELECT 'players', 'team_id', team_id FROM players
    UNION ALL SELECT 'teams', 'home_ballpark_id', home_ballpark_id FROM teams
    UNION ALL SELECT 'ballparks', 'home_team_id', home_team_id FROM ballparks
),
looked_up AS (
    SELECT *, CASE
        WHEN column_name = 'game_id' THEN id IN (SELECT game_id FROM games)
        WHEN suffix(column_name, 'team_id') THEN id IN (SELECT team_id FROM teams)
        WHEN suffix(column_name, 'ballpark_id') THEN id IN (SELECT ballpark_id FROM ballparks)
        ELSE id IN (SELECT player_id FROM players)
    END AS found
    FROM held
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(id) AS null_rows,
    count(id) FILTER (NOT found) AS dangling_rows,
    count(DISTINCT id) FILTER (NOT found) AS dangling_ids
FROM looked_up
GROUP BY ALL
