-- Each batter's season line.
WITH finished AS (
    SELECT *, list_position(['Single', 'Double', 'Triple', 'HomeRun'], outcome) AS bases
    FROM {{plate_appearances}}
    WHERE batter_id IS NOT NULL AND pitch_date IS NOT NULL AND outcome <> 'Unfinished'
)
SELECT
    year(pitch_date)::INTEGER AS season,
    batter_id,
    count(*) AS appearances,
    count(*) FILTER (outcome NOT IN ('Walk', 'HitByPitch', 'Sacrifice')) AS at_bats,
    count(bases) AS hits,
    count(*) FILTER (outcome = 'HomeRun') AS home_runs,
    count(*) FILTER (outcome = 'Walk') AS walks,
    count(*) FILTER (outcome = 'Strikeout') AS strikeouts,
    hits / nullif(at_bats, 0) AS batting_average,
    (hits + walks + count(*) FILTER (outcome = 'HitByPitch')) / appearances AS on_base_rate,
    coalesce(sum(bases), 0) / nullif(at_bats, 0) AS slugging
FROM finished
GROUP BY season, batter_id
