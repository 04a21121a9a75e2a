-- One row per record and needed field of the files that have all their headers, with the value as
-- text and the reason, if any, to refuse the record.
WITH cells AS MATERIALIZED {{csv_cells}},
slots AS (
    SELECT file_key, cell AS header, min(slot) AS slot FROM cells WHERE record_number = 0 GROUP BY ALL
),
layouts AS (
    SELECT file_key, needed.*, slot
    FROM {{classify_tracking_files}}
    JOIN {{needed_headers}} AS needed USING (file_kind)
    LEFT JOIN slots USING (file_key, header)
    QUALIFY bool_and(slot IS NOT NULL) OVER (PARTITION BY file_key)
),
records AS (SELECT DISTINCT file_key, record_number FROM cells WHERE record_number > 0),
fields AS (
    SELECT
        layouts.*,
        record_number,
        CASE
            WHEN type <> 'VARCHAR' THEN if(lower(trim(cell, ' ')) IN ('', 'nan'), NULL, trim(cell, ' '))
            WHEN field <> if(file_kind = 'pitch', 'pitcher_set', 'play_result') THEN cell
            WHEN cell <> 'Undefined' AND lower(cell) <> 'nan' THEN cell
        END AS value
    FROM records JOIN layouts USING (file_key) LEFT JOIN cells USING (file_key, record_number, slot)
),
checked AS MATERIALIZED (
    SELECT
        *,
        CASE WHEN type <> 'VARCHAR' AND regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(value AS DOUBLE)
        END AS number,
        value IS NOT NULL AND (CASE type
            WHEN 'DATE' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0
            WHEN 'DOUBLE' THEN isfinite(number)
            WHEN 'INTEGER' THEN number = try_cast(number AS INTEGER)
            ELSE true
        END) IS NOT TRUE AS invalid
    FROM fields
),
faults AS (
    SELECT
        file_key,
        record_number,
        try_cast(max(number) FILTER (field = 'pitch_number') AS INTEGER) AS pitch_number,
        string_agg(header, ',' ORDER BY header) FILTER (invalid) AS bad_headers
    FROM checked
    GROUP BY ALL
),
reasons AS (
    SELECT *, CASE
        WHEN bad_headers IS NOT NULL THEN 'bad_value'
        WHEN pitch_number IS NULL THEN 'no_pitch_number'
        WHEN record_number < max(record_number) FILTER (bad_headers IS NULL)
            OVER (PARTITION BY file_key, pitch_number) THEN 'superseded'
    END AS reason
    FROM faults
)
SELECT reasons.*, file_kind, field, field_order, type, value, number
FROM checked JOIN reasons USING (file_key, record_number)
