-- What merging the change feed would do to each match. Writes nothing.
WITH compared AS (
    SELECT match_id, held.match_day AS old_day, sent.match_day AS new_day,
           concat_ws(',',
               if(held.competition_code IS DISTINCT FROM sent.competition_code,
                  'competition_code', NULL),
               if(held.match_timestamp_utc IS DISTINCT FROM sent.match_timestamp_utc,
                  'match_timestamp_utc', NULL),
               if(held.status IS DISTINCT FROM sent.status, 'status', NULL),
               if(held.home_team IS DISTINCT FROM sent.home_team, 'home_team', NULL),
               if(held.away_team IS DISTINCT FROM sent.away_team, 'away_team', NULL),
               if(held.score_home IS DISTINCT FROM sent.score_home, 'score_home', NULL),
               if(held.score_away IS DISTINCT FROM sent.score_away, 'score_away', NULL)) AS changes
    FROM {{last_valid_updates}} AS sent LEFT JOIN {{dated_matches}} AS held USING (match_id))
SELECT match_id,
       CASE WHEN old_day IS NULL THEN 'insert' WHEN old_day != new_day THEN 'move'
            WHEN changes != '' THEN 'update' ELSE 'unchanged' END AS action,
       if(old_day IS NULL, NULL, changes) AS changed_columns, old_day, new_day
FROM compared
