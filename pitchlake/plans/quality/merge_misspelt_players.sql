-- Team-mates compared pair by pair, and everyone reached through chains of one-edit differences.
WITH RECURSIVE names AS {{player_name_keys}},
links AS MATERIALIZED (
    SELECT a.player_id AS one, b.player_id AS other
    FROM names AS a JOIN names AS b USING (team_id)
    WHERE abs(length(a.name_key) - length(b.name_key)) <= 1 AND list_bool_or([
        a.name_key[:i] = b.name_key[:i] AND list_has_any(
            [a.name_key[i + 1:], a.name_key[i + 2:]], [b.name_key[i + 1:], b.name_key[i + 2:]]
        )
        FOR i IN range(length(a.name_key) + 1)
    ])
),
reached(player_id, member) AS (
    SELECT player_id, player_id FROM players
    UNION
    SELECT player_id, other FROM reached JOIN links ON member = one
)
SELECT player_id, min(member) AS surviving_id, count(*) AS group_size FROM reached GROUP BY ALL
