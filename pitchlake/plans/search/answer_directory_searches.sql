-- The matches of each valid team or ballpark search.
WITH requests AS MATERIALIZED (
    SELECT
        *,
        coalesce(given['order'], if(endpoint = 'teams', 'DESC', 'ASC')) AS direction,
        regexp_replace(given['home_ballpark_name'], '(?s)^((?:\\.|[^\\])*)\\$', '\1\\\\') AS home_pattern
    FROM {{valid_requests}}
),
matches AS (
    SELECT requests.*, team_id AS match_id, team_name AS match_name
    FROM requests, (teams JOIN ballparks ON home_ballpark_id = ballpark_id)
    WHERE endpoint = 'teams'
        AND (given['team_name'] IS NULL OR team_name LIKE anywhere['team_name'] ESCAPE '\')
        AND (given['league'] IS NULL OR league LIKE anywhere['league'] ESCAPE '\')
        AND (home_pattern IS NULL OR ballpark_name LIKE home_pattern ESCAPE '\')
    UNION ALL
    SELECT requests.*, ballpark_id, ballpark_name
    FROM requests, ballparks
    WHERE endpoint = 'ballparks'
        AND (given['ballpark_name'] IS NULL OR ballpark_name LIKE anywhere['ballpark_name'] ESCAPE '\')
        AND (given['city'] IS NULL OR city LIKE anywhere['city'] ESCAPE '\')
        AND (given['state'] IS NULL OR state_code LIKE anywhere['state'] ESCAPE '\')
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY if(direction = 'DESC', match_name, NULL) DESC NULLS FIRST, match_name NULLS LAST, match_id
    ) AS place,
    endpoint, match_id, match_name
FROM matches
QUALIFY given['limit'] IS NULL OR place <= page_size
