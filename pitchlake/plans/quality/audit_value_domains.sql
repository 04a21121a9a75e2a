-- Each stored value, as text, against the rule for its column.
WITH checks AS (
    SELECT 'pitches' AS table_name, unnest([
        ('inning', inning::VARCHAR, inning >= 1),
        ('outs', outs::VARCHAR, outs BETWEEN 0 AND 3),
        ('strikes', strikes::VARCHAR, strikes BETWEEN 0 AND 3),
        ('balls', balls::VARCHAR, balls BETWEEN 0 AND 4),
        ('top_or_bottom', top_or_bottom, top_or_bottom IN ('Top', 'Bottom')),
        ('auto_pitch_type', auto_pitch_type, auto_pitch_type IN {{pitch_types}}),
        ('pitch_call', pitch_call, pitch_call = 'Undefined' OR pitch_call IN {{pitch_calls}}),
        ('play_result', play_result, play_result = 'Undefined' OR play_result IN {{play_results}})
    ]) AS rule
    FROM (SELECT 1) LEFT JOIN pitches ON true
    UNION ALL
    SELECT 'players', unnest([
        (hand[1], hand[2], hand[2] IN ('Left', 'Right', 'Switch', 'Unknown'))
        FOR hand IN [
            ['player_pitching_handedness', player_pitching_handedness],
            ['player_batting_handedness', player_batting_handedness]
        ]
    ])
    FROM (SELECT 1) LEFT JOIN players ON true
    UNION ALL
    SELECT 'teams', unnest([
        ('league', league, league IN ('north', 'south')),
        ('team_name', team_name, length(team_name) <= 100)
    ])
    FROM (SELECT 1) LEFT JOIN teams ON true
    UNION ALL
    SELECT 'ballparks', unnest([
        ('ballpark_name', ballpark_name, length(ballpark_name) <= 100),
        ('city', city, length(city) <= 100),
        ('state_code', state_code, length(state_code) <= 2)
    ])
    FROM (SELECT 1) LEFT JOIN ballparks ON true
)
SELECT
    table_name,
    rule[1] AS column_name,
    count(rule[2]) AS checked,
    count(rule[2]) FILTER (NOT rule[3]) AS violations,
    count(DISTINCT rule[2]) FILTER (NOT rule[3]) AS bad_values
FROM checks
GROUP BY ALL
