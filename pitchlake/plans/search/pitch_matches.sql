-- Every pair of a valid pitch search and a pitch that passes its filters.
WITH searches AS MATERIALIZED (
    SELECT
        request_id, first_place, last_place,
        coalesce(given['order'], 'DESC') AS direction,
        lower(given['game_id']) AS game, lower(given['pitcher_id']) AS pitcher,
        lower(given['batter_id']) AS batter, lower(given['catcher_id']) AS catcher,
        try_cast(given['inning'] AS INTEGER) AS inning, try_cast(given['outs'] AS INTEGER) AS outs,
        try_cast(given['balls'] AS INTEGER) AS balls, try_cast(given['strikes'] AS INTEGER) AS strikes,
        given['top_or_bottom'] AS half, given['auto_pitch_type'] AS type,
        given['pitch_call'] AS call, given['play_result'] AS result,
        try_cast(given['date'] AS DATE) AS day,
        try_cast(given['date_range_start'] AS DATE) AS first_day,
        try_cast(given['date_range_end'] AS DATE) AS last_day
    FROM {{valid_requests}}
    WHERE endpoint = 'pitches'
)
SELECT request_id, first_place, last_place, s.direction, game_id, pitch_number, pitch_date, pitch_time
FROM searches AS s, pitches AS p
WHERE (s.game IS NULL OR s.game = p.game_id)
    AND (s.pitcher IS NULL OR s.pitcher = p.pitcher_id)
    AND (s.batter IS NULL OR s.batter = p.batter_id)
    AND (s.catcher IS NULL OR s.catcher = p.catcher_id)
    AND (s.inning IS NULL OR s.inning = p.inning)
    AND (s.outs IS NULL OR s.outs = p.outs)
    AND (s.balls IS NULL OR s.balls = p.balls)
    AND (s.strikes IS NULL OR s.strikes = p.strikes)
    AND (s.half IS NULL OR s.half = p.top_or_bottom)
    AND (s.type IS NULL OR s.type = p.auto_pitch_type)
    AND (s.call IS NULL OR s.call = p.pitch_call)
    AND (s.result IS NULL OR s.result = p.play_result)
    AND (s.day IS NULL OR s.day = p.pitch_date)
    AND (first_day IS NULL OR last_day IS NULL OR p.pitch_date BETWEEN first_day AND last_day)
