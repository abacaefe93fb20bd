-- Every match entry of bronze as a typed row, before any filter.
SELECT source_file, competition_code, season, match_id, match_timestamp_utc, match_timestamp_br,
       match_time, match_day, status, home_team, away_team, score_home, score_away, logo_home,
       logo_away, ingestion_ts
FROM {{bronze_entries}}
