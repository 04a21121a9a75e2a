-- The pitch numbers that only a correcting file has, or only its game.
WITH files AS MATERIALIZED {{file_decisions}},
numbers AS MATERIALIZED (
    SELECT DISTINCT file_key, pitch_number FROM {{record_fields}} WHERE reason IS NULL
),
corrections AS (SELECT * FROM files WHERE decision IN ('update', 'overlay')),
in_file AS (SELECT file_key, pitch_number, decision FROM corrections JOIN numbers USING (file_key)),
in_game AS (
    SELECT file_key, pitch_number, decision
    FROM corrections JOIN pitches ON game_id = stored_game_id
    WHERE pitch_number IS NOT NULL
    UNION
    SELECT corrections.file_key, pitch_number, corrections.decision
    FROM corrections
    JOIN files USING (home_team_id, visiting_team_id, game_date, daily_game_number)
    JOIN numbers ON numbers.file_key = files.file_key
    WHERE files.decision = 'insert'
)
SELECT *, 'not_stored' AS problem FROM (FROM in_file EXCEPT FROM in_game)
UNION ALL
SELECT *, 'not_in_file' FROM (FROM in_game EXCEPT FROM in_file)
