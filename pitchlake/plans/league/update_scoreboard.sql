-- Each game's last accepted entry.
SELECT game_id, unnest(state), fetched_at AS last_updated
FROM {{scoreboard_entries}}
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY turn DESC) = 1
