-- The fixtures that are stored under more than one id.
WITH folded AS (
    SELECT match_id, ingestion_ts, match_timestamp_utc,
           [{{folded_name}} FOR team IN [home_team, away_team]] AS sides
    FROM silver_matches
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL)
SELECT match_id,
       first_value(match_id) OVER (fixture ORDER BY ingestion_ts DESC, match_id) AS kept_match_id,
       match_id = kept_match_id AS is_kept, count(*) OVER fixture AS copies
FROM folded
WINDOW fixture AS (PARTITION BY match_timestamp_utc, sides)
QUALIFY copies > 1
