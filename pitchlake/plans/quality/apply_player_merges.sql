-- The players who are merged into another, with both names.
SELECT merged.player_id, own.player_name, surviving_id, survivor.player_name AS surviving_name
FROM {{merge_misspelt_players}} AS merged
JOIN players AS own USING (player_id)
JOIN players AS survivor ON survivor.player_id = surviving_id
WHERE merged.player_id <> surviving_id
