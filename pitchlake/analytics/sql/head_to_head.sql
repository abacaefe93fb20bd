-- The record of every pair of teams that have met.
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (scored > conceded) AS wins_a, count(*) FILTER (scored < conceded) AS wins_b,
       count(*) FILTER (scored = conceded) AS draws, sum(scored)::BIGINT AS goals_a,
       sum(conceded)::BIGINT AS goals_b, arg_max(match_id, number) AS last_match_id,
       arg_max(match_day, number) AS last_day
FROM {{team_results}}
WHERE team < opponent
GROUP BY ALL
