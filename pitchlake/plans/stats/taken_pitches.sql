-- The called pitches, each with its cell of the strike zone grid.
SELECT
    catcher_id,
    batter_side,
    least(greatest(floor(4 * plate_loc_side), -8), 7)::INTEGER AS side_cell,
    least(greatest(floor(4 * plate_loc_height), 0), 19)::INTEGER AS height_cell,
    (pitch_call = 'StrikeCalled')::INTEGER AS strike
FROM pitches
WHERE pitch_call IN ('StrikeCalled', 'BallCalled')
    AND batter_side IN ('Left', 'Right')
    AND isfinite(COLUMNS('^plate_loc_'))
