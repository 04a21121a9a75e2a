-- The stored players with their hands brought up to date, and the sighted players who are new.
WITH with_team AS (
    SELECT *, (SELECT min(team_id) FROM teams WHERE team_code = roster.team_code) AS team_id
    FROM {{sighted_roster}} AS roster
),
sighted AS (
    SELECT *, (
        SELECT min(player_id) FROM players
        WHERE player_name = with_team.player_name AND team_id = with_team.team_id
    ) AS player_id
    FROM with_team
),
stored AS (
    SELECT
        player_id, player_name, team_code,
        player_pitching_handedness AS throws,
        player_batting_handedness AS bats
    FROM players LEFT JOIN teams USING (team_id)
)
SELECT
    player_id AS stored_player_id,
    coalesce(stored.player_name, sighted.player_name) AS player_name,
    coalesce(stored.team_code, sighted.team_code) AS team_code,
    if(throws <> 'Undefined' AND lower(throws) <> 'nan', throws, coalesce(pitching_hand, throws))
        AS player_pitching_handedness,
    if(bats NOT IN ('Undefined', batting_hand) AND lower(bats) <> 'nan', 'Switch', coalesce(batting_hand, bats))
        AS player_batting_handedness
FROM stored FULL JOIN sighted USING (player_id)
