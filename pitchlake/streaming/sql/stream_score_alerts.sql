-- An alert for every goal and every goal taken back.
SELECT update_id, match_id, updated_at, score_home, score_away,
       score_home - lag(score_home, 1, 0) OVER life AS home_change,
       score_away - lag(score_away, 1, 0) OVER life AS away_change,
       if(home_change < 0 OR away_change < 0, 'taken_back', 'goal') AS kind
FROM {{typed_updates}}
WHERE score_home + score_away IS NOT NULL
WINDOW life AS (PARTITION BY match_id ORDER BY recency)
QUALIFY home_change != 0 OR away_change != 0
