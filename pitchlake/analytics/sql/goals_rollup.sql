-- Goal figures by month, season, league and in all.
WITH matches AS (
    SELECT league_name, season, date_trunc('month', match_timestamp_br)::DATE AS match_month,
           coalesce(score_home, 0) + coalesce(score_away, 0) AS goals,
           if(status = 'FINISHED', score_home + score_away, NULL) AS final_goals
    FROM silver_matches)
SELECT CASE grouping(league_name, season, match_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'season' WHEN 3 THEN 'league' ELSE 'all' END AS level,
       league_name, season, match_month, count(*) AS total_matches,
       sum(goals)::BIGINT AS total_goals,
       ((200 * total_goals + total_matches) // (2 * total_matches)) / 100 AS avg_goals_match,
       count(final_goals) AS finished_matches,
       ((200 * sum(final_goals) + finished_matches) // nullif(2 * finished_matches, 0)) / 100
           AS avg_goals_finished
FROM matches
GROUP BY ROLLUP (league_name, season, match_month)
HAVING count(*) > 0
