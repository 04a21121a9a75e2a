-- The runs from each pitch to the end of its half inning, averaged per state.
WITH merged AS (
    SELECT
        max(COLUMNS(['outs', 'balls', 'strikes'])),
        sum(coalesce(max(runs_scored), 0)) OVER (
            PARTITION BY game_id, inning, top_or_bottom ORDER BY pitch_number DESC
        ) AS to_come
    FROM pitches
    WHERE COLUMNS(['game_id', 'inning', 'pitch_number']) IS NOT NULL AND top_or_bottom IN ('Top', 'Bottom')
    GROUP BY game_id, inning, top_or_bottom, pitch_number
)
SELECT
    outs, balls, strikes,
    count(*) AS pitch_count,
    avg(to_come) AS expected_runs,
    avg((to_come > 0)::INTEGER) AS scoring_share
FROM merged
WHERE outs BETWEEN 0 AND 2 AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
GROUP BY ALL
