-- How often each table's natural keys occur.
WITH keys(table_name, parts) AS (
    SELECT 'pitches', [game_id, pitch_number::VARCHAR] FROM pitches
    UNION ALL
    SELECT 'games', [home_team_id, visiting_team_id, game_date::VARCHAR, daily_game_number::VARCHAR] FROM games
    UNION ALL SELECT 'players', [player_name, team_id] FROM players
    UNION ALL SELECT 'teams', [team_code] FROM teams
    UNION ALL SELECT 'ballparks', [ballpark_name] FROM ballparks
),
counted AS (
    SELECT table_name, parts, list_count(parts) = len(parts) AS keyed, count(*) AS copies
    FROM keys
    GROUP BY ALL
)
SELECT
    table_name,
    sum(if(keyed, 0, copies))::BIGINT AS unkeyed_rows,
    count(*) FILTER (keyed) AS distinct_keys,
    count(*) FILTER (keyed AND copies > 1) AS repeated_keys,
    sum(if(keyed, copies - 1, 0))::BIGINT AS surplus_rows
FROM counted
GROUP BY ALL
