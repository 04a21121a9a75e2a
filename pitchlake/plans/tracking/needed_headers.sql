-- The headers that each kind of file needs, with the field that each fills.
WITH fielders(prefix, label) AS (
    VALUES ('first_b', '1B'), ('second_b', '2B'), ('third_b', '3B'), ('ss', 'SS'),
        ('lf', 'LF'), ('cf', 'CF'), ('rf', 'RF')
),
fields AS (
    SELECT name AS field, type, cid AS field_order
    FROM pragma_table_info('pitches')
    WHERE NOT suffix(name, '_id')
    UNION ALL
    SELECT unnest(['pitcher', 'batter', 'catcher', 'catcher_team', 'home_team', 'away_team']),
        'VARCHAR', NULL
    UNION ALL
    SELECT prefix || '_name', 'VARCHAR', NULL FROM fielders
),
headers AS (
    SELECT
        fields.*,
        label IS NOT NULL OR field = 'detected_shift' AS positioning_only,
        CASE
            WHEN regexp_full_match(field, 'pfx[xz]|[va]?[xyz]0') THEN field
            WHEN field = 'pitch_number' THEN 'PitchNo'
            WHEN field = 'pitch_date' THEN 'Date'
            WHEN field = 'pitch_time' THEN 'Time'
            WHEN field = 'pa_of_inning' THEN 'PAofInning'
            WHEN field = 'pitch_of_pa' THEN 'PitchofPA'
            WHEN field = 'top_or_bottom' THEN 'Top/Bottom'
            WHEN field = 'pitcher_team_code' THEN 'PitcherTeam'
            WHEN field = 'batter_team_code' THEN 'BatterTeam'
            WHEN field = 'k_or_bb' THEN 'KorBB'
            ELSE concat(label || '_', array_to_string([
                upper(word[1]) || word[2:]
                FOR word IN string_split(field[coalesce(length(prefix) + 2, 1):], '_')
            ], ''))
        END AS header
    FROM fields LEFT JOIN fielders ON field ^@ (prefix || '_')
)
SELECT 'pitch' AS file_kind, field, header, type, field_order FROM headers WHERE NOT positioning_only
UNION ALL
SELECT 'positioning', field, header, type, field_order
FROM headers
WHERE positioning_only
    OR header IN ('PitchNo', 'Date', 'Time', 'PitchCall', 'PlayResult', 'PitcherTeam')
