-- Each team's points and position after every day on which it played.
WITH progress AS (
    SELECT competition_code, season, team, match_day,
           (sum(count(*)) OVER so_far)::BIGINT AS played,
           (sum(sum(earned)) OVER so_far)::BIGINT AS points,
           lead(match_day, 1, DATE 'infinity') OVER so_far AS next_day
    FROM {{team_results}}
    GROUP BY competition_code, season, team, match_day
    WINDOW so_far AS (PARTITION BY competition_code, season, team ORDER BY match_day))
SELECT own.* EXCLUDE (next_day), (1 + count(rival.team))::INTEGER AS position
FROM progress AS own
LEFT JOIN progress AS rival
       ON rival.competition_code IS NOT DISTINCT FROM own.competition_code
      AND rival.season IS NOT DISTINCT FROM own.season
      AND rival.match_day <= own.match_day AND own.match_day < rival.next_day
      AND rival.points > own.points
GROUP BY ALL
