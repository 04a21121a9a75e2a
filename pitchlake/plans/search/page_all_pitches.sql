-- Every pitch's place in the unfiltered search, at 1,000 rows a page.
SELECT
    row_number() OVER (
        ORDER BY pitch_date NULLS LAST, pitch_time DESC NULLS FIRST, game_id NULLS LAST, pitch_number NULLS LAST
    ) AS place,
    ceil(place / 1000)::BIGINT AS page,
    game_id, pitch_number, pitch_date, pitch_time
FROM pitches
