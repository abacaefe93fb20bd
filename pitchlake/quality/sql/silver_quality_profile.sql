-- The faulty stored matches, counted per competition and fault.
SELECT competition_code, count(*) AS matches, count(*) - count(league_name) AS no_league,
       count(*) FILTER (coalesce(home_team, '') = '' OR coalesce(away_team, '') = '') AS no_team,
       count(*) FILTER (coalesce(logo_home, '') = '' OR coalesce(logo_away, '') = '') AS no_logo,
       count(*) FILTER ((score_home IS NULL) != (score_away IS NULL)) AS half_score,
       count(*) FILTER (status = 'FINISHED' AND score_home + score_away IS NULL)
           AS finished_unscored,
       count(*) FILTER (coalesce(status, '') NOT IN (
           'SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED', 'SUSPENDED',
           'CANCELLED', 'AWARDED')) AS unknown_status,
       count(*) FILTER (status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED')
                        AND match_timestamp_utc < last_merge - INTERVAL 24 HOUR) AS overdue
FROM (SELECT *, max(ingestion_ts) OVER () AS last_merge FROM silver_matches)
GROUP BY competition_code
