-- Each game's pitch numbers and the gaps between them.
WITH numbers AS (
    SELECT
        game_id,
        pitch_number,
        pitch_number - lag(pitch_number, 1, 0) OVER (PARTITION BY game_id ORDER BY pitch_number) - 1 AS gap,
        bool_or(isfinite(rel_speed)) AS has_speed,
        bool_or(len([c FOR c IN coordinates IF isfinite(c)]) = 14) AS has_positions
    FROM (SELECT game_id, pitch_number, rel_speed, [*COLUMNS('_at_release_')] AS coordinates FROM pitches)
    WHERE pitch_number >= 1
    GROUP BY game_id, pitch_number
)
SELECT
    game_id, game_date, verified,
    count(pitch_number) AS pitch_count,
    max(pitch_number) AS last_number,
    coalesce(sum(gap), 0)::BIGINT AS missing_numbers,
    coalesce(max(gap), 0)::BIGINT AS longest_gap,
    count(*) FILTER (has_speed) AS with_speed,
    count(*) FILTER (has_positions) AS with_positions
FROM games LEFT JOIN numbers USING (game_id)
GROUP BY ALL
