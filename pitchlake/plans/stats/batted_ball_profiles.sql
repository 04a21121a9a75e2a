-- Each batter's measured balls in play.
SELECT
    batter_id,
    count(*) AS batted_balls,
    avg(exit_speed) AS mean_exit_speed,
    list(exit_speed ORDER BY exit_speed)[(9 * count(*) + 9) // 10] AS p90_exit_speed,
    avg((exit_speed >= 95)::INTEGER) AS hard_hit_share,
    avg((angle < 10)::INTEGER) AS ground_ball_share,
    max(distance) FILTER (isfinite(distance)) AS max_distance
FROM pitches
WHERE batter_id IS NOT NULL AND pitch_call = 'InPlay' AND isfinite(exit_speed) AND isfinite(angle)
GROUP BY ALL
