-- The verdict on each logged request.
WITH endpoints(endpoint, names) AS (
    VALUES
        ('pitches', [
            'game_id', 'pitcher_id', 'batter_id', 'catcher_id', 'inning', 'top_or_bottom', 'outs',
            'strikes', 'balls', 'auto_pitch_type', 'play_result', 'pitch_call', 'date',
            'date_range_start', 'date_range_end'
        ]),
        ('players', [
            'player_id', 'team_id', 'player_name', 'team_name', 'player_pitching_handedness',
            'player_batting_handedness'
        ]),
        ('games', ['home_team_name', 'visiting_team_name', 'ballpark_name', 'date']),
        ('teams', ['team_name', 'league', 'home_ballpark_name']),
        ('ballparks', ['ballpark_name', 'city', 'state'])
),
given AS (
    SELECT *, if(regexp_full_match(value, '\d{1,9}'), try_cast(value AS INTEGER), NULL) AS number
    FROM {{request_parameters}} JOIN endpoints USING (endpoint)
    WHERE name IN names OR name IN ('page', 'limit', 'order')
),
offenders AS (
    SELECT request_id, string_agg(name, ',' ORDER BY name) AS bad_params
    FROM given
    WHERE NOT is_text OR (CASE
        WHEN name IN ('page', 'inning') THEN number >= 1
        WHEN name = 'limit' THEN number BETWEEN 1 AND 1000
        WHEN name IN ('outs', 'strikes') THEN number <= 3
        WHEN name = 'balls' THEN number <= 4
        WHEN name = 'order' THEN value IN ('ASC', 'DESC')
        WHEN name = 'top_or_bottom' THEN value IN ('Top', 'Bottom')
        WHEN name = 'league' THEN value IN ('north', 'south')
        WHEN suffix(name, '_handedness') THEN value IN ('Left', 'Right', 'Switch', 'Unknown')
        WHEN name = 'auto_pitch_type' THEN value IN {{pitch_types}}
        WHEN name = 'pitch_call' THEN value = 'Undefined' OR value IN {{pitch_calls}}
        WHEN name = 'play_result' THEN value = 'Undefined' OR value IN {{play_results}}
        WHEN suffix(name, '_id') THEN regexp_full_match(
            lower(value), '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'
        )
        WHEN endpoint = 'pitches'
            THEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0
        WHEN endpoint = 'players' THEN true
        WHEN suffix(name, '_team_name') THEN value IN (SELECT team_name FROM teams)
        ELSE length(value) <= CASE name WHEN 'date' THEN 50 WHEN 'state' THEN 2 ELSE 100 END
    END) IS NOT TRUE
    GROUP BY ALL
)
SELECT DISTINCT
    request_id,
    endpoint,
    CASE
        WHEN endpoint NOT IN (SELECT endpoint FROM endpoints) THEN 'unknown_endpoint'
        WHEN json_type(try_cast(coalesce(params, '{}') AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN bad_params IS NOT NULL THEN 'invalid'
        ELSE 'valid'
    END AS verdict,
    bad_params
FROM search_requests LEFT JOIN offenders USING (request_id)
