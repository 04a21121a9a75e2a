-- The stored teams and the sighted codes that are new.
WITH sighted AS (
    SELECT team_code, sum(sightings) AS sightings FROM {{sighted_roster}} GROUP BY ALL
)
SELECT
    team_id AS stored_team_id, team_code, team_name, league, home_ballpark_id,
    if(team_id > min(team_id) OVER (PARTITION BY team_code), 0, coalesce(sightings, 0))::BIGINT AS sightings
FROM teams FULL JOIN sighted USING (team_code)
