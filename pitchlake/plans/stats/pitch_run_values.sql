-- The change in expected runs from each pitch to the next, summed per season, pitcher and type.
WITH merged AS (
    SELECT
        game_id, inning, top_or_bottom, pitch_number,
        max(COLUMNS(['outs', 'balls', 'strikes', 'runs_scored', 'pitcher_id', 'pitch_date', 'auto_pitch_type']))
    FROM pitches
    WHERE COLUMNS(['game_id', 'inning', 'pitch_number']) IS NOT NULL AND top_or_bottom IN ('Top', 'Bottom')
    GROUP BY game_id, inning, top_or_bottom, pitch_number
),
valued AS (
    SELECT
        merged.*,
        expected_runs AS own,
        lead(expected_runs, 1, 0) OVER (PARTITION BY game_id, inning, top_or_bottom ORDER BY pitch_number) AS following
    FROM merged LEFT JOIN {{run_expectancy}} USING (outs, balls, strikes)
)
SELECT
    year(pitch_date)::INTEGER AS season, pitcher_id, auto_pitch_type,
    count(*) AS pitch_count,
    sum(coalesce(runs_scored, 0))::BIGINT AS runs,
    sum(own) AS expected_before,
    sum(valued.following) AS expected_after,
    round(runs + expected_after - expected_before, 9) AS run_value
FROM valued
WHERE own IS NOT NULL AND valued.following IS NOT NULL AND pitcher_id IS NOT NULL AND pitch_date IS NOT NULL
    AND auto_pitch_type IN {{pitch_types}}
GROUP BY 1, 2, 3
