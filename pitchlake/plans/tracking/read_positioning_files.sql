-- The accepted records of positioning files.
WITH fields AS (
    SELECT file_key, record_number, field, value
    FROM {{record_fields}}
    WHERE file_kind = 'positioning' AND reason IS NULL
)
SELECT
    file_key,
    record_number,
    pitcher_team_code,
    COLUMNS('_name$'),
    pitch_number::INTEGER AS pitch_number,
    pitch_date::DATE AS pitch_date,
    pitch_time,
    pitch_call,
    play_result,
    detected_shift,
    COLUMNS('_position_at_release_')::DOUBLE
FROM fields PIVOT (any_value(value) FOR field IN (
    pitcher_team_code, first_b_name, second_b_name, third_b_name, ss_name, lf_name, cf_name, rf_name,
    pitch_number, pitch_date, pitch_time, pitch_call, play_result, detected_shift,
    first_b_position_at_release_x, first_b_position_at_release_z,
    second_b_position_at_release_x, second_b_position_at_release_z,
    third_b_position_at_release_x, third_b_position_at_release_z,
    ss_position_at_release_x, ss_position_at_release_z,
    lf_position_at_release_x, lf_position_at_release_z,
    cf_position_at_release_x, cf_position_at_release_z,
    rf_position_at_release_x, rf_position_at_release_z
))
