-- The first ten places of each season in three categories.
WITH batting AS {{batting_lines}},
totals(season, category, player_id, total) AS (
    SELECT season, 'hits', batter_id, hits FROM batting
    UNION ALL SELECT season, 'home_runs', batter_id, home_runs FROM batting
    UNION ALL SELECT season, 'strikeouts', pitcher_id, strikeouts FROM {{pitching_lines}}
)
SELECT
    season, category, player_id,
    rank() OVER (PARTITION BY season, category ORDER BY total DESC) AS place,
    total, player_name, team_name
FROM totals LEFT JOIN players USING (player_id) LEFT JOIN teams USING (team_id)
WHERE total > 0
QUALIFY place <= 10
