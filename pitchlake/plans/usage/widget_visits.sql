-- Each user's launches, split wherever more than 30 minutes pass.
WITH gaps AS (
    SELECT *, epoch_us(launched_at) - lag(epoch_us(launched_at)) OVER in_order AS gap
    FROM widget_launches
    WHERE user_id IS NOT NULL AND launched_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY launched_at)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY user_id ORDER BY launched_at) AS visit
    FROM gaps
)
SELECT
    user_id,
    min(launched_at) AS started_at,
    max(launched_at) AS ended_at,
    count(*) AS launches,
    count(DISTINCT widget_id) AS widget_count
FROM numbered
GROUP BY user_id, visit
