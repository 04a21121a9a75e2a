-- Swings and misses over every subset of four dimensions.
WITH situations AS (
    SELECT
        pitcher_team_code,
        auto_pitch_type,
        if(pitcher_throws = batter_side, 'same', 'opposite') AS matchup,
        balls || '-' || strikes AS ball_strike_count,
        pitch_call
    FROM pitches
    WHERE pitcher_team_code IS NOT NULL
        AND auto_pitch_type IN {{pitch_types}}
        AND pitcher_throws IN ('Left', 'Right') AND batter_side IN ('Left', 'Right')
        AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
)
SELECT
    pitcher_team_code, auto_pitch_type, matchup, ball_strike_count,
    count(*) AS pitch_count,
    count(*) FILTER (pitch_call IN {{swing_calls}}) AS swings,
    count(*) FILTER (pitch_call = 'StrikeSwinging') AS whiffs,
    avg((pitch_call = 'StrikeSwinging')::INTEGER) FILTER (pitch_call IN {{swing_calls}}) AS whiff_rate
FROM situations
GROUP BY CUBE (pitcher_team_code, auto_pitch_type, matchup, ball_strike_count)
HAVING pitch_count > 0
