-- The pitches whose count is not the one that the previous pitch leads to.
WITH merged AS (
    SELECT
        game_id,
        pitch_number,
        max(COLUMNS(['inning', 'top_or_bottom', 'pa_of_inning', 'balls', 'strikes', 'pitch_call']))
    FROM pitches
    GROUP BY ALL
)
SELECT
    game_id,
    pitch_number,
    lag(pitch_call) OVER appearance AS previous_call,
    balls,
    strikes,
    lag(balls + (pitch_call ^@ 'Ball')::BIGINT) OVER appearance AS expected_balls,
    lag(strikes + (pitch_call ^@ 'Strike' OR pitch_call ^@ 'Foul' AND strikes < 2)::BIGINT)
        OVER appearance AS expected_strikes
FROM merged
WHERE COLUMNS(['game_id', 'inning', 'top_or_bottom', 'pa_of_inning']) IS NOT NULL
WINDOW appearance AS (
    PARTITION BY game_id, inning, top_or_bottom, pa_of_inning ORDER BY pitch_number
)
QUALIFY lag(pitch_number) OVER appearance = pitch_number::BIGINT - 1
    AND previous_call IN {{pitch_calls}}
    AND previous_call NOT IN ('InPlay', 'HitByPitch')
    AND (balls <> expected_balls OR strikes <> expected_strikes)
