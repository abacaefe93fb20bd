-- Gold over the relation counted. Whole numbers make the half-up rounding exact.
SELECT league_name, match_day, count(*) AS total_matches,
       sum(coalesce(score_home, 0) + coalesce(score_away, 0))::BIGINT AS total_goals,
       ((200 * total_goals + total_matches) // (2 * total_matches)) / 100 AS avg_goals_match
FROM counted
GROUP BY league_name, match_day
