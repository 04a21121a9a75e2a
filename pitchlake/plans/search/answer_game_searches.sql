-- The page of each valid game search.
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY if(given['order'] = 'ASC', game_date, NULL), game_date DESC, game_id
    ) AS place,
    named.*,
    count(*) OVER (PARTITION BY request_id) AS total
FROM {{valid_requests}}, {{named_games}} AS named
WHERE endpoint = 'games'
    AND (given['home_team_name'] IS NULL OR given['home_team_name'] = home_team_name)
    AND (given['visiting_team_name'] IS NULL OR given['visiting_team_name'] = visiting_team_name)
    AND (given['ballpark_name'] IS NULL OR ballpark_name LIKE anywhere['ballpark_name'] ESCAPE '\')
    AND (given['date'] IS NULL OR game_date::VARCHAR LIKE anywhere['date'] ESCAPE '\')
QUALIFY place BETWEEN first_place AND last_place
