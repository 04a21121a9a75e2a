-- The share of strikes in each cell.
SELECT
    batter_side, side_cell, height_cell,
    count(*) AS taken,
    sum(strike)::BIGINT AS called_strikes,
    avg(strike) AS strike_rate
FROM {{taken_pitches}}
GROUP BY ALL
