-- The types of consecutive pitches within a plate appearance.
WITH merged AS (
    SELECT
        game_id,
        pitch_number,
        max(COLUMNS(['pitcher_id', 'inning', 'top_or_bottom', 'pa_of_inning', 'auto_pitch_type']))
    FROM pitches
    GROUP BY ALL
),
paired AS (
    SELECT pitcher_id, lag(auto_pitch_type) OVER appearance AS previous_type, auto_pitch_type AS next_type
    FROM merged
    WHERE COLUMNS(*) IS NOT NULL AND auto_pitch_type IN {{pitch_types}}
    WINDOW appearance AS (
        PARTITION BY game_id, pitcher_id, inning, top_or_bottom, pa_of_inning ORDER BY pitch_number
    )
    QUALIFY lag(pitch_number) OVER appearance = pitch_number::BIGINT - 1
)
SELECT
    pitcher_id, previous_type, next_type,
    count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher_id, previous_type) AS share
FROM paired
GROUP BY pitcher_id, previous_type, next_type
