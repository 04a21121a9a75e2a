-- Launches and distinct users per widget and UTC day.
SELECT
    widget_id,
    make_timestamp(epoch_us(launched_at))::DATE AS launch_date,
    count(*) AS total_launches,
    count(DISTINCT user_id) AS unique_launches
FROM widget_launches
WHERE launched_at IS NOT NULL
GROUP BY ALL
