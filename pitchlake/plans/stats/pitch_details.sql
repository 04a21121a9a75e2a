-- Every pitch with the names behind its ids.
SELECT
    game_id, pitch_number, pitch_call,
    if(isnan(rel_speed), NULL, rel_speed) AS rel_speed,
    game_date, verified,
    (SELECT team_name FROM teams WHERE team_id = home_team_id) AS home_team_name,
    (SELECT team_name FROM teams WHERE team_id = visiting_team_id) AS visiting_team_name,
    (SELECT ballpark_name FROM ballparks WHERE ballpark_id = games.ballpark_id) AS ballpark_name,
    (SELECT team_name FROM players JOIN teams USING (team_id) WHERE player_id = pitcher_id)
        AS pitcher_team_name,
    (SELECT player_name FROM players WHERE player_id = pitcher_id) AS pitcher_name,
    (SELECT player_name FROM players WHERE player_id = batter_id) AS batter_name,
    (SELECT player_name FROM players WHERE player_id = catcher_id) AS catcher_name,
    (SELECT player_name FROM players WHERE player_id = first_b_player_id) AS first_b_name,
    (SELECT player_name FROM players WHERE player_id = second_b_player_id) AS second_b_name,
    (SELECT player_name FROM players WHERE player_id = third_b_player_id) AS third_b_name,
    (SELECT player_name FROM players WHERE player_id = ss_player_id) AS ss_name,
    (SELECT player_name FROM players WHERE player_id = lf_player_id) AS lf_name,
    (SELECT player_name FROM players WHERE player_id = cf_player_id) AS cf_name,
    (SELECT player_name FROM players WHERE player_id = rf_player_id) AS rf_name
FROM pitches LEFT JOIN games USING (game_id)
