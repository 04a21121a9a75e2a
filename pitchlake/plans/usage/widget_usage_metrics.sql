-- Launches and distinct users per widget and timeframe as of 2025-07-01.
WITH timeframes AS (
    SELECT timeframe_type, TIMESTAMPTZ '2025-07-01 00:00:00+00' - length AS timeframe_start
    FROM {{trailing_timeframes}}
    UNION ALL
    SELECT 'all_time', TIMESTAMPTZ '1970-01-01 00:00:00+00'
)
SELECT
    widget_id, timeframe_type, timeframe_start,
    count(*) AS total_launches,
    count(DISTINCT user_id) AS unique_launches
FROM widget_launches JOIN timeframes ON timeframe_type = 'all_time' OR launched_at >= timeframe_start
GROUP BY ALL
