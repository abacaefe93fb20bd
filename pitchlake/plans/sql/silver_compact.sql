-- Store silver in few files per day, and describe each stored day.
SELECT match_day, count(*) AS matches, count(score_home + score_away) AS scored_matches,
       min(match_id) AS min_match_id, max(match_id) AS max_match_id,
       max(ingestion_ts) AS last_ingestion_ts, ceil(count(*) / 4000000)::BIGINT AS data_files
FROM {{dated_matches}}
GROUP BY match_day
