-- Each profile's five nearest, by comparing all pairs.
WITH profiles AS (
    SELECT
        pitcher_id,
        auto_pitch_type,
        [mean_speed / 2, mean_spin / 150, mean_vert_break / 3, mean_horz_break / 3] AS shape
    FROM {{pitcher_arsenals}}
    WHERE COLUMNS('^mean_') IS NOT NULL
)
SELECT
    own.pitcher_id,
    auto_pitch_type,
    (row_number() OVER nearest)::INTEGER AS place,
    other.pitcher_id AS similar_pitcher_id,
    list_distance(own.shape, other.shape) AS distance
FROM profiles AS own JOIN profiles AS other USING (auto_pitch_type)
WHERE own.pitcher_id <> other.pitcher_id
WINDOW nearest AS (
    PARTITION BY own.pitcher_id, auto_pitch_type
    ORDER BY list_distance(own.shape, other.shape), other.pitcher_id
)
QUALIFY place <= 5
