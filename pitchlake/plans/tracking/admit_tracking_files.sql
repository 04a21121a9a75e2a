-- What the ingest does with each file.
SELECT file_key, decision, stored_game_id FROM {{file_decisions}}
