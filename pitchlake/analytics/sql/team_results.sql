-- Both sides of every result, numbered per team in kick-off order.
SELECT *, CASE sign(scored - conceded) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS outcome,
       CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS earned,
       row_number() OVER (PARTITION BY team ORDER BY match_timestamp_utc, match_id) AS number
FROM {{team_appearances}}
WHERE status = 'FINISHED' AND scored + conceded IS NOT NULL AND team != opponent
