-- The saved team search.
SELECT
    row_number() OVER (ORDER BY team_name DESC, team_id) AS place,
    team_id, team_name, league,
    struct_pack(ballpark_id, ballpark_name, city, state_code, dimensions) AS ballpark
FROM teams JOIN ballparks ON home_ballpark_id = ballpark_id
WHERE team_name LIKE '%Falls%' AND league LIKE '%north%' AND ballpark_name LIKE '%Park'
