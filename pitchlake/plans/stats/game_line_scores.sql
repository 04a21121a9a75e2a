-- Each half inning with the score after it.
WITH halves AS (
    SELECT
        game_id, inning, top_or_bottom,
        sum(runs)::BIGINT AS runs,
        count(*) FILTER (outcome IN ('Single', 'Double', 'Triple', 'HomeRun')) AS hits,
        sum(outs_made)::BIGINT AS outs_made
    FROM {{plate_appearances}}
    GROUP BY ALL
)
SELECT
    *,
    coalesce(sum(runs) FILTER (top_or_bottom = 'Top') OVER so_far, 0)::BIGINT AS visiting_score,
    coalesce(sum(runs) FILTER (top_or_bottom = 'Bottom') OVER so_far, 0)::BIGINT AS home_score
FROM halves
WINDOW so_far AS (PARTITION BY game_id ORDER BY inning, top_or_bottom DESC)
