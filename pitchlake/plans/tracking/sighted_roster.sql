-- The players that the records of loading files name, per team code, with the hands that they show.
WITH records AS (
    SELECT turn, record_number, map_from_entries(list((field, value))) AS cell
    FROM {{record_fields}} JOIN {{file_decisions}} USING (file_key)
    WHERE reason IS NULL AND type = 'VARCHAR' AND decision IN ('insert', 'update', 'overlay')
    GROUP BY ALL
),
roles(name, team, hand) AS (
    VALUES ('pitcher', 'pitcher_team_code', 'pitcher_throws'),
        ('batter', 'batter_team_code', 'batter_side'),
        ('catcher', 'catcher_team', NULL)
    UNION ALL
    SELECT unnest(['first_b', 'second_b', 'third_b', 'ss', 'lf', 'cf', 'rf']) || '_name',
        'pitcher_team_code', NULL
),
sightings AS (
    SELECT
        turn,
        record_number,
        name AS role,
        cell[name] AS player_name,
        cell[team] AS team_code,
        if(cell[hand] = 'Undefined' OR lower(cell[hand]) = 'nan', NULL, cell[hand]) AS known_hand
    FROM records, roles
    WHERE lower(player_name) <> 'nan' AND team_code IS NOT NULL
)
SELECT
    team_code,
    player_name,
    count(*) AS sightings,
    arg_min(known_hand, (turn, record_number)) FILTER (role = 'pitcher') AS pitching_hand,
    if(
        count(DISTINCT known_hand) FILTER (role = 'batter') > 1,
        'Switch',
        min(known_hand) FILTER (role = 'batter')
    ) AS batting_hand
FROM sightings
GROUP BY ALL
