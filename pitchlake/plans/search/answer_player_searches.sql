-- The page of each valid player search.
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY if(given['order'] = 'DESC', player_name, NULL) DESC, player_name, player_id
    ) AS place,
    player_id, player_name, team_name,
    count(*) OVER (PARTITION BY request_id) AS total,
    ceil(total / page_size)::BIGINT AS pages
FROM {{valid_requests}}, (players LEFT JOIN teams USING (team_id))
WHERE endpoint = 'players'
    AND (given['player_id'] IS NULL OR lower(given['player_id']) = player_id)
    AND (given['team_id'] IS NULL OR lower(given['team_id']) = team_id)
    AND (given['player_pitching_handedness'] IS NULL
        OR given['player_pitching_handedness'] = player_pitching_handedness)
    AND (given['player_batting_handedness'] IS NULL
        OR given['player_batting_handedness'] = player_batting_handedness)
    AND (given['player_name'] IS NULL OR player_name LIKE anywhere['player_name'] ESCAPE '\')
    AND (given['team_name'] IS NULL OR team_name LIKE anywhere['team_name'] ESCAPE '\')
QUALIFY place BETWEEN first_place AND last_place
