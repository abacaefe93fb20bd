-- Every kick-off notice with its timely results, or with nulls if it got none.
WITH updates AS {{typed_updates}}
SELECT began.update_id AS start_update_id, ended.update_id AS end_update_id, began.match_id,
       began.updated_at AS started_at,
       (epoch_us(ended.updated_at) - epoch_us(began.updated_at)) // 1000000 AS elapsed_seconds,
       ended.score_home, ended.score_away
FROM (FROM updates WHERE status = 'IN_PLAY' AND score_home = 0 AND score_away = 0) AS began
LEFT JOIN (FROM updates WHERE status = 'FINISHED') AS ended
       ON ended.match_id = began.match_id
      AND ended.updated_at BETWEEN began.updated_at AND began.updated_at + INTERVAL 4 HOUR
