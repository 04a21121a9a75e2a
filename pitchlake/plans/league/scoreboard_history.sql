-- The entries that differ from their game's previous one.
WITH changes AS (
    SELECT *
    FROM {{scoreboard_entries}}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY game_id ORDER BY turn)
)
SELECT
    game_id,
    (row_number() OVER game)::INTEGER AS version,
    fetched_at AS valid_from,
    lead(fetched_at) OVER game AS valid_to,
    unnest(state)
FROM changes
WINDOW game AS (PARTITION BY game_id ORDER BY turn)
