-- Each file's game, or the first reason to reject it.
WITH needed AS (SELECT file_kind, list(header) AS needed FROM {{needed_headers}} GROUP BY ALL),
described AS (
    SELECT
        names.*,
        list_has_all(headers, needed) AS has_headers,
        sibling_key,
        if(file_kind = 'pitch', own.home_code, sibling.home_code) AS home,
        if(file_kind = 'pitch', own.away_code, sibling.away_code) AS away,
        if(regexp_full_match(date_cell, '\d{4}-\d\d-\d\d'), try_cast(date_cell AS DATE), NULL) AS game_date
    FROM {{classify_tracking_files}} AS names
    JOIN {{file_summaries}} AS own USING (file_key)
    LEFT JOIN {{match_sibling_files}} AS sibling USING (file_key)
    LEFT JOIN needed USING (file_kind)
),
resolved AS (
    SELECT
        *,
        (SELECT min(team_id) FROM teams WHERE team_code = home) AS home_team_id,
        (SELECT min(team_id) FROM teams WHERE team_code = away) AS visiting_team_id,
        (SELECT min(ballpark_id) FROM ballparks WHERE ballpark_name = described.ballpark_name) AS ballpark_id
    FROM described
),
judged AS (
    SELECT *, CASE
        WHEN file_kind = 'other' THEN 'bad_name'
        WHEN NOT has_headers THEN 'missing_header'
        WHEN file_kind = 'positioning' AND sibling_key IS NULL THEN 'no_sibling'
        WHEN game_date IS NULL THEN 'no_date'
        WHEN ballpark_id IS NULL THEN 'unknown_ballpark'
        WHEN home_team_id IS NULL OR visiting_team_id IS NULL THEN 'unknown_team'
    END AS reject_reason
    FROM resolved
)
SELECT file_key, reject_reason, unnest(CASE WHEN reject_reason IS NULL
    THEN struct_pack(home_team_id, visiting_team_id, ballpark_id, game_date, daily_game_number)
END)
FROM judged
