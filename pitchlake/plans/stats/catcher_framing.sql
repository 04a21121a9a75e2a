-- Each catcher's called strikes, and the sum of their pitches' cell rates.
WITH rated AS (
    SELECT *, avg(strike) OVER (PARTITION BY batter_side, side_cell, height_cell) AS expectation
    FROM {{taken_pitches}}
)
SELECT
    catcher_id,
    player_name,
    count(*) AS taken,
    sum(strike)::BIGINT AS called_strikes,
    sum(expectation) AS expected_strikes,
    called_strikes / nullif(expected_strikes, 0) AS strike_ratio
FROM rated LEFT JOIN players ON player_id = catcher_id
WHERE catcher_id IS NOT NULL
GROUP BY catcher_id, player_name
