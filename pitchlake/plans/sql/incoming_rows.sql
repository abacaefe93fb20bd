-- The relation incoming in the shape of silver.
SELECT competition_code, season, match_id::BIGINT AS match_id, match_timestamp_utc,
       match_timestamp_br, match_time, status, home_team, away_team, score_home, score_away,
       logo_home, logo_away, ingestion_ts, league_name
FROM incoming
