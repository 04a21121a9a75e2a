-- Every non-empty cell of every file whose quotes are balanced. Record 0 is the header; a record of
-- empty cells only is kept by its first cell.
WITH files AS (
    SELECT file_key, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
    ) AS lines
    FROM tracking_files
),
lines AS (
    SELECT file_key, generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) AS line
    FROM files
),
records AS (
    SELECT *, regexp_extract_all(',' || line, ',(?:"[^"]*"|[^",])*') AS cells FROM lines
),
cells AS (
    SELECT file_key, record_number, generate_subscripts(cells, 1) AS slot, unnest(cells) AS written
    FROM records
)
SELECT
    file_key,
    record_number::INTEGER AS record_number,
    slot,
    nullif(if(written ^@ ',"', replace(written[3:-2], '""', '"'), written[2:]), '') AS cell
FROM cells
WHERE cell IS NOT NULL OR slot = 1
