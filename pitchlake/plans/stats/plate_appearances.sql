-- Each plate appearance as its last pitch, with sums over all its pitches.
WITH merged AS (
    SELECT
        game_id, inning, top_or_bottom, pa_of_inning, pitch_number,
        max(COLUMNS([
            'batter_id', 'pitcher_id', 'pitch_date', 'k_or_bb', 'pitch_call', 'play_result',
            'runs_scored', 'outs_on_play'
        ]))
    FROM pitches
    WHERE COLUMNS(['game_id', 'inning', 'pa_of_inning', 'pitch_number']) IS NOT NULL
        AND top_or_bottom IN ('Top', 'Bottom')
    GROUP BY ALL
)
SELECT
    game_id, inning, top_or_bottom, pa_of_inning, batter_id, pitcher_id, pitch_date,
    CASE
        WHEN k_or_bb IN ('Strikeout', 'Walk') THEN k_or_bb
        WHEN pitch_call = 'HitByPitch' THEN 'HitByPitch'
        WHEN play_result IN {{play_results}} THEN play_result
        ELSE 'Unfinished'
    END AS outcome,
    count(*) OVER appearance AS pitch_count,
    coalesce(sum(runs_scored) OVER appearance, 0)::BIGINT AS runs,
    coalesce(sum(outs_on_play) OVER appearance, 0)::BIGINT + if(k_or_bb = 'Strikeout', 1, 0) AS outs_made
FROM merged
WINDOW appearance AS (PARTITION BY game_id, inning, top_or_bottom, pa_of_inning)
QUALIFY pitch_number = max(pitch_number) OVER appearance
