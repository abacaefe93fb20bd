-- Land one run's two days of matches from the change feed, and read them back.
WITH known AS (
    SELECT * FROM {{typed_updates}}
    WHERE updated_at <= TIMESTAMP '2019-02-16 23:00:00'
    QUALIFY recency = max(recency) OVER (PARTITION BY match_id))
SELECT competition_code, season, '2019-02-16' AS extraction_date,
       (count(*) OVER (PARTITION BY competition_code))::INTEGER AS envelope_size,
       (row_number() OVER (PARTITION BY competition_code ORDER BY match_id))::INTEGER AS position,
       match_id, utc_date, status, home_team, away_team, score_home, score_away,
       coalesce(len(referees), 0)::INTEGER AS referee_count
FROM known SEMI JOIN leagues ON competition_code = code
WHERE season = 2019 - (competition_code = 'CL')::INTEGER
  AND match_timestamp_utc::DATE IN (DATE '2019-02-16', DATE '2019-02-17')
