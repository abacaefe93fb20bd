-- The date ranges to ask the provider for again, since their matches never got a result.
WITH days AS (
    SELECT competition_code, match_timestamp_utc::DATE AS day, count(*) AS matches,
           coalesce(season, year(match_timestamp_utc) - (competition_code = 'CL')::INT) AS season
    FROM silver_matches JOIN leagues ON competition_code = code
    WHERE (status IN ('POSTPONED', 'CANCELLED', 'AWARDED')
           OR status = 'FINISHED' AND score_home + score_away IS NOT NULL) IS NOT TRUE
      AND match_timestamp_utc < (SELECT max(ingestion_ts) FROM silver_matches) - INTERVAL 24 HOUR
    GROUP BY ALL),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY competition_code, season ORDER BY day) AS gap
    FROM days),
runs AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY competition_code, season ORDER BY day)
                  AS run
    FROM gaps)
SELECT competition_code, season, min(day) AS date_from, max(day) AS date_to,
       sum(matches)::BIGINT AS open_matches
FROM runs
GROUP BY competition_code, season, run
