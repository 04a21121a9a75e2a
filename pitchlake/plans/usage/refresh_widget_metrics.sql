-- The run of 2025-07-01, and the trailing rows that remain from the run a week before.
SELECT * FROM {{widget_usage_metrics}}
UNION ALL
SELECT widget_id, timeframe_type, run_at - length, count(*), count(DISTINCT user_id)
FROM widget_launches, {{trailing_timeframes}}, (SELECT TIMESTAMPTZ '2025-06-24 00:00:00+00' AS run_at)
WHERE launched_at >= run_at - length AND launched_at < run_at
GROUP BY ALL
