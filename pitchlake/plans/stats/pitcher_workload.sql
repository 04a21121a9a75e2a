-- Each pitcher's days, each set against their earlier ones.
WITH days AS (
    SELECT
        pitcher_id,
        pitch_date,
        count(DISTINCT (game_id, pitch_number)) AS pitch_count,
        count(DISTINCT game_id) AS game_count
    FROM pitches
    WHERE COLUMNS(['pitcher_id', 'pitch_date', 'game_id', 'pitch_number']) IS NOT NULL
    GROUP BY ALL
),
looking_back AS (
    SELECT today.*, today.pitch_date - earlier.pitch_date AS days_ago, earlier.pitch_count AS thrown
    FROM days AS today JOIN days AS earlier USING (pitcher_id)
)
SELECT
    pitcher_id, pitch_date, pitch_count, game_count,
    (min(days_ago) FILTER (days_ago > 0) - 1)::INTEGER AS rest_days,
    (sum(thrown) FILTER (days_ago BETWEEN 0 AND 6))::BIGINT AS last_7_days,
    (sum(thrown) FILTER (days_ago BETWEEN 0 AND 29))::BIGINT AS last_30_days
FROM looking_back
GROUP BY ALL
