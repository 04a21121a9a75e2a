-- Each pitcher's season line.
WITH totals AS (
    SELECT
        year(pitch_date)::INTEGER AS season,
        pitcher_id,
        count(DISTINCT game_id) AS game_count,
        count(*) FILTER (outcome <> 'Unfinished') AS batters_faced,
        count(*) FILTER (outcome IN ('Single', 'Double', 'Triple', 'HomeRun')) AS hits,
        count(*) FILTER (outcome = 'Walk') AS walks,
        count(*) FILTER (outcome = 'Strikeout') AS strikeouts,
        sum(pitch_count)::BIGINT AS pitch_count,
        sum(outs_made)::BIGINT AS outs_made,
        sum(runs)::BIGINT AS runs
    FROM {{plate_appearances}}
    WHERE pitcher_id IS NOT NULL AND pitch_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    3 * (walks + hits) / nullif(outs_made, 0) AS whip,
    27 * runs / nullif(outs_made, 0) AS runs_per_nine
FROM totals
