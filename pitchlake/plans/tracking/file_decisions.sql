-- Each file with its game, its turn among all files and its decision.
WITH stored AS (
    SELECT
        home_team_id, visiting_team_id, game_date, daily_game_number,
        min(game_id) AS stored_game_id,
        arg_min(verified, game_id) AS stored_verified
    FROM games
    GROUP BY ALL
),
files AS (
    SELECT
        identified.*,
        file_kind,
        verified,
        stored_game_id,
        stored_verified,
        EXISTS (FROM pitches WHERE game_id = stored_game_id) AS has_pitches,
        row_number() OVER (ORDER BY arrived_at, file_key) AS turn
    FROM {{identify_file_games}} AS identified
    LEFT JOIN stored USING (home_team_id, visiting_team_id, game_date, daily_game_number)
    JOIN {{classify_tracking_files}} USING (file_key)
    JOIN tracking_files USING (file_key)
)
SELECT *, CASE
    WHEN reject_reason IS NOT NULL THEN 'reject'
    WHEN file_kind = 'positioning'
        THEN if(has_pitches OR bool_or(file_kind = 'pitch') OVER game, 'overlay', 'hold')
    WHEN NOT has_pitches AND count(*) FILTER (file_kind = 'pitch') OVER earlier = 0 THEN 'insert'
    WHEN verified AND stored_verified IS NOT TRUE
        AND count(*) FILTER (file_kind = 'pitch' AND verified) OVER earlier = 0 THEN 'update'
    ELSE 'skip'
END AS decision
FROM files
WINDOW game AS (PARTITION BY home_team_id, visiting_team_id, game_date, daily_game_number),
    earlier AS (
        PARTITION BY home_team_id, visiting_team_id, game_date, daily_game_number
        ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
