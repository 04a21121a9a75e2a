-- Each fielder's mean spot, and the distances from it.
WITH spots AS (
    SELECT
        unnest([*COLUMNS('_player_id$')]) AS player_id,
        unnest(['first_b', 'second_b', 'third_b', 'ss', 'lf', 'cf', 'rf']) AS fielder,
        batter_side,
        unnest([*COLUMNS('_at_release_x$')]) AS x,
        unnest([*COLUMNS('_at_release_z$')]) AS z
    FROM pitches
),
centred AS (
    SELECT *, avg(x) OVER post AS mean_x, avg(z) OVER post AS mean_z
    FROM spots
    WHERE player_id IS NOT NULL AND batter_side IN ('Left', 'Right') AND isfinite(x) AND isfinite(z)
    WINDOW post AS (PARTITION BY player_id, fielder, batter_side)
)
SELECT
    player_id, fielder, batter_side,
    count(*) AS observations,
    mean_x, mean_z,
    sqrt(avg((x - mean_x) ^ 2 + (z - mean_z) ^ 2)) AS spread
FROM centred
GROUP BY ALL
