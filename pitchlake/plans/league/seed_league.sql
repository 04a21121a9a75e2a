-- Teams and ballparks after seeding: attributes from the first entry, links from the last.
WITH listed AS (
    SELECT fetch_id, fetched_at, json_extract(body, '$.ballparks[*]') AS entries
    FROM {{readable_documents}}
    WHERE feed = 'ballparks'
),
entries AS (
    SELECT *
    FROM (
        SELECT
            (fetched_at, fetch_id, generate_subscripts(entries, 1)) AS turn,
            unnest(entries) AS entry
        FROM listed
    )
    WHERE json_type(entry, '$.teamCode') = 'VARCHAR' AND json_type(entry, '$.name') = 'VARCHAR'
),
named AS (
    SELECT
        entity,
        entry ->> own_member AS natural_key,
        arg_min(entry, turn) AS first_entry,
        arg_max(entry ->> other_member, turn) AS last_link
    FROM entries,
        (VALUES ('team', 'teamCode', 'name'), ('ballpark', 'name', 'teamCode'))
            AS sides(entity, own_member, other_member)
    GROUP BY ALL
),
stored(entity, stored_id, natural_key, team_name, league, city, state_code, linked_key) AS (
    SELECT 'team', team_id, team_code, team_name, league, NULL, NULL, ballpark_name
    FROM teams LEFT JOIN ballparks ON home_ballpark_id = ballpark_id
    UNION ALL
    SELECT 'ballpark', ballpark_id, ballpark_name, NULL, NULL, city, state_code, team_code
    FROM ballparks LEFT JOIN teams ON home_team_id = team_id
)
SELECT stored.* REPLACE (
    if(
        stored_id = min(stored_id) OVER (PARTITION BY entity, natural_key),
        coalesce(last_link, linked_key),
        linked_key
    ) AS linked_key
)
FROM stored LEFT JOIN named USING (entity, natural_key)
UNION ALL
SELECT
    entity, NULL, natural_key,
    if(entity = 'team', first_entry ->> 'teamName', NULL),
    if(entity = 'team', first_entry ->> 'league', NULL),
    if(entity = 'ballpark', first_entry ->> 'city', NULL),
    if(entity = 'ballpark', first_entry ->> 'state', NULL),
    last_link
FROM named ANTI JOIN stored USING (entity, natural_key)
