-- Each team's record per season.
WITH finals AS {{final_games}},
results(season, team_name, own, other) AS (
    SELECT season, home_team_name, home_team_score, visiting_team_score FROM finals
    UNION ALL
    SELECT season, visiting_team_name, visiting_team_score, home_team_score FROM finals
)
SELECT
    season,
    team_name,
    count(*) FILTER (own > other) AS wins,
    count(*) FILTER (own < other) AS losses,
    count(*) FILTER (own = other) AS ties,
    sum(own)::BIGINT AS runs_for,
    sum(other)::BIGINT AS runs_against,
    wins / nullif(wins + losses, 0) AS win_share,
    rank() OVER (PARTITION BY season ORDER BY wins - losses DESC) AS place
FROM results
GROUP BY season, team_name
