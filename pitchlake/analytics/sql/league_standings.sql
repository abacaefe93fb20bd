-- The league table of every competition and season.
WITH records AS (
    SELECT competition_code, season, team, count(*) AS played,
           count(*) FILTER (outcome = 'W') AS won, count(*) FILTER (outcome = 'D') AS drawn,
           count(*) FILTER (outcome = 'L') AS lost, sum(scored)::BIGINT AS goals_for,
           sum(conceded)::BIGINT AS goals_against,
           sum(scored - conceded)::BIGINT AS goal_difference, sum(earned)::BIGINT AS points
    FROM {{team_results}}
    GROUP BY ALL)
SELECT competition_code, season, team,
       (rank() OVER (PARTITION BY competition_code, season
                     ORDER BY points DESC, goal_difference DESC, goals_for DESC))::INTEGER
           AS position,
       * EXCLUDE (competition_code, season, team)
FROM records
