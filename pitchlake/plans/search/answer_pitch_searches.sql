-- The page of each valid pitch search.
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY
            pitch_date NULLS LAST,
            if(direction = 'DESC', pitch_time, NULL) DESC NULLS FIRST,
            pitch_time NULLS LAST, game_id NULLS LAST, pitch_number NULLS LAST
    ) AS place,
    game_id, pitch_number, pitch_date, pitch_time
FROM {{pitch_matches}}
QUALIFY place BETWEEN first_place AND last_place
