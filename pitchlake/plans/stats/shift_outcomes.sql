-- Each team's shifts, and the balls put in play against them.
SELECT
    pitcher_team_code, batter_side, detected_shift,
    count(*) AS pitch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher_team_code, batter_side) AS usage_share,
    count(*) FILTER (pitch_call = 'InPlay' AND play_result IS DISTINCT FROM 'HomeRun') AS balls_in_play,
    count(*) FILTER (pitch_call = 'InPlay' AND play_result IN ('Single', 'Double', 'Triple')) AS hits,
    hits / nullif(balls_in_play, 0) AS hit_rate
FROM pitches
WHERE pitcher_team_code IS NOT NULL AND detected_shift IS NOT NULL AND batter_side IN ('Left', 'Right')
GROUP BY pitcher_team_code, batter_side, detected_shift
