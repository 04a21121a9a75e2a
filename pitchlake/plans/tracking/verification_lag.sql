-- Per ballpark, the wait from a game's first unverified file to its first verified one.
WITH waits AS (
    SELECT
        ballpark_name,
        epoch_us(min(arrived_at) FILTER (verified)) - epoch_us(min(arrived_at) FILTER (NOT verified)) AS wait
    FROM {{classify_tracking_files}} JOIN tracking_files USING (file_key)
    WHERE file_kind = 'pitch'
    GROUP BY name_date, ballpark_name, daily_game_number
    HAVING bool_or(NOT verified)
),
lags AS (SELECT ballpark_name, if(wait < 0, 0, wait // 1000000) AS lag FROM waits)
SELECT
    ballpark_name,
    count(*) AS game_count,
    count(*) - count(lag) AS pending_games,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_seconds,
    max(lag) AS max_lag_seconds
FROM lags
GROUP BY ALL
