-- The trailing metrics of each Monday's run.
WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2023-01-02 00:00:00+00', TIMESTAMPTZ '2025-06-30 00:00:00+00', to_hours(7 * 24)
    )) AS run_at
),
timeframes AS (
    SELECT run_at, timeframe_type, run_at - length AS timeframe_start FROM runs, {{trailing_timeframes}}
)
SELECT
    widget_id, run_at, timeframe_type, timeframe_start,
    count(*) AS total_launches,
    count(DISTINCT user_id) AS unique_launches
FROM widget_launches JOIN timeframes ON launched_at BETWEEN timeframe_start AND run_at
GROUP BY ALL
