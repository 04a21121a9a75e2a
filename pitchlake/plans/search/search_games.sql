-- Page 1 of the saved game search.
SELECT row_number() OVER (ORDER BY game_date DESC, game_id) AS place, *, count(*) OVER () AS total
FROM {{named_games}}
WHERE visiting_team_name = 'Guest Squad'
    AND ballpark_name LIKE '%a%'
    AND game_date::VARCHAR LIKE '%202_-0%'
QUALIFY place <= 20
