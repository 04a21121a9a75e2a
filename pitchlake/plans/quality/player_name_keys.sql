-- Players with their name in lower case and with single spaces.
SELECT player_id, team_id, regexp_replace(trim(lower(player_name), ' '), ' +', ' ', 'g') AS name_key
FROM players
