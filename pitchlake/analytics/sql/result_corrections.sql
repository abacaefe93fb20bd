-- The final scores that the provider changed afterwards.
SELECT update_id, match_id, updated_at AS corrected_at, lag(score_home) OVER life AS old_home,
       lag(score_away) OVER life AS old_away, score_home, score_away,
       sign(score_home - score_away) != sign(old_home - old_away) AS outcome_changed
FROM {{typed_updates}}
WHERE status = 'FINISHED' AND score_home + score_away IS NOT NULL
WINDOW life AS (PARTITION BY match_id ORDER BY recency)
QUALIFY score_home != old_home OR score_away != old_away
