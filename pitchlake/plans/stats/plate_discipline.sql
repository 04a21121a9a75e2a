-- Each batter's swings inside and outside the zone.
WITH seen AS (
    SELECT
        batter_id,
        pitch_call,
        plate_loc_side BETWEEN -0.83 AND 0.83 AND plate_loc_height BETWEEN 1.5 AND 3.5 AS in_zone,
        pitch_call IN {{swing_calls}} AS swung
    FROM pitches
    WHERE batter_id IS NOT NULL AND isfinite(COLUMNS('^plate_loc_')) AND pitch_call IN {{pitch_calls}}
)
SELECT
    batter_id,
    count(*) AS pitch_count,
    count(*) FILTER (in_zone) AS zone_pitches,
    count(*) FILTER (swung) AS swings,
    avg(swung::INTEGER) FILTER (in_zone) AS zone_swing_rate,
    avg(swung::INTEGER) FILTER (NOT in_zone) AS chase_rate,
    avg((pitch_call = 'StrikeSwinging')::INTEGER) FILTER (swung) AS whiff_rate
FROM seen
GROUP BY ALL
