-- The speeds that are more than 15% off the pitcher's median for the type.
SELECT
    game_id, pitch_number, pitcher_id, auto_pitch_type, rel_speed,
    quantile_disc(rel_speed, 0.5) OVER kind AS median_speed
FROM pitches
WHERE pitcher_id IS NOT NULL AND auto_pitch_type IN {{pitch_types}} AND isfinite(rel_speed)
WINDOW kind AS (PARTITION BY pitcher_id, auto_pitch_type)
QUALIFY count(*) OVER kind >= 5 AND abs(rel_speed - median_speed) > 0.15::DOUBLE * median_speed
