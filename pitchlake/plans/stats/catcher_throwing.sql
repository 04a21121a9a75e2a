-- Each catcher's measured throws.
SELECT
    catcher_id,
    count(*) AS throws,
    min(pop_time) AS best_pop_time,
    median(pop_time) AS median_pop_time,
    avg(exchange_time) FILTER (isfinite(exchange_time)) AS mean_exchange_time,
    avg(throw_speed) FILTER (isfinite(throw_speed)) AS mean_throw_speed
FROM pitches
WHERE catcher_id IS NOT NULL
    AND isfinite(pop_time)
    AND catcher_throw_release_confidence IS DISTINCT FROM 'Low'
GROUP BY ALL
