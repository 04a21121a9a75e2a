-- Control totals per natural game key after an undisturbed ingest. Tag 8 is tagged_pitch_type.
WITH game_keys AS (
    SELECT
        home_team_id, visiting_team_id, game_date, daily_game_number,
        count(*) AS game_rows,
        bool_or(verified) AS verified
    FROM {{ingest_games}}
    GROUP BY ALL
)
SELECT
    game_keys.*,
    count(tags) AS pitch_rows,
    count(detected_shift) AS positioned_rows,
    count(*) FILTER (tags[8] = 'Undefined') AS untagged_rows,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs
FROM game_keys
LEFT JOIN {{ingest_tracking_files}} USING (home_team_id, visiting_team_id, game_date, daily_game_number)
GROUP BY ALL
