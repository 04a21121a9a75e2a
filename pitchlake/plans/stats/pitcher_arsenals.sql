-- Each pitcher's use and mean readings of each pitch type.
SELECT
    pitcher_id,
    auto_pitch_type,
    count(*) AS pitch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher_id) AS usage_share,
    avg(rel_speed) FILTER (isfinite(rel_speed)) AS mean_speed,
    max(rel_speed) FILTER (isfinite(rel_speed)) AS max_speed,
    avg(spin_rate) FILTER (isfinite(spin_rate)) AS mean_spin,
    avg(induced_vert_break) FILTER (isfinite(induced_vert_break)) AS mean_vert_break,
    avg(horz_break) FILTER (isfinite(horz_break)) AS mean_horz_break
FROM pitches
WHERE pitcher_id IS NOT NULL AND auto_pitch_type IN {{pitch_types}}
GROUP BY pitcher_id, auto_pitch_type
