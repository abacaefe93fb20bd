-- The three matches with the most goals in every competition and season.
SELECT competition_code, season,
       (row_number() OVER (
           PARTITION BY competition_code, season
           ORDER BY score_home + score_away DESC, match_timestamp_utc, match_id))::INTEGER AS place,
       match_id, home_team, away_team, score_home, score_away, score_home + score_away AS goals
FROM silver_matches
WHERE status = 'FINISHED' AND goals IS NOT NULL
QUALIFY place <= 3
