-- The accepted game entries of all scoreboard fetches.
WITH listed AS (
    SELECT fetch_id, fetched_at, CASE
        WHEN json_type(body, '$.games') <> 'NULL' THEN json_extract(body, '$.games[*]')
        WHEN json_type(body, '$.schedule.game') = 'OBJECT' THEN [json_extract(body, '$.schedule.game')]
        ELSE json_extract(body, '$.schedule.game[*]')
    END AS entries
    FROM {{readable_documents}}
    WHERE feed = 'scoreboard'
),
entries AS (
    SELECT fetch_id, fetched_at, generate_subscripts(entries, 1) AS slot, unnest(entries) AS entry
    FROM listed
),
members AS (
    SELECT *, entry ->> 'gamedate' AS day, json_extract_string(entry, [
        '$.homescore', '$.awayscore', '$.gamestatus.inningsplayed', '$.gamestatus.regulationinnings'
    ]) AS numbers
    FROM entries
)
SELECT
    entry ->> 'gameid' AS game_id,
    fetched_at,
    (fetched_at, fetch_id, slot) AS turn,
    {
        game_date: try_cast(day AS DATE),
        home_team_name: entry ->> '$.hometeam.teamname',
        visiting_team_name: entry ->> '$.awayteam.teamname',
        home_team_score: try_cast(numbers[1] AS INTEGER),
        visiting_team_score: try_cast(numbers[2] AS INTEGER),
        game_status: entry ->> '$.gamestatus.status',
        innings_played: try_cast(numbers[3] AS INTEGER),
        regulation_innings: try_cast(numbers[4] AS INTEGER),
        gametime: entry ->> 'gametime',
        field: entry ->> 'field',
        timezone: entry ->> 'timezone'
    } AS state
FROM members
WHERE game_id IS NOT NULL
    AND json_type(entry, '$.hometeam') = 'OBJECT'
    AND json_type(entry, '$.awayteam') = 'OBJECT'
    AND (day IS NULL OR regexp_full_match(day, '\d{4}-\d\d-\d\d') AND year(try_cast(day AS DATE)) > 0)
    AND len([
        n FOR n IN numbers
        IF n IS NOT NULL AND (NOT regexp_full_match(n, '-?\d+') OR try_cast(n AS INTEGER) IS NULL)
    ]) = 0
