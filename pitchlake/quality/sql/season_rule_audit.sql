-- How many matches the extraction misses by asking for the wrong season.
WITH asked AS (
    SELECT competition_code, season,
           date_trunc('month', match_timestamp_utc)::DATE AS kickoff_month,
           year(match_timestamp_utc) - (competition_code = 'CL')::INTEGER AS asked_season
    FROM {{last_updates}})
SELECT competition_code, kickoff_month, asked_season, count(*) AS matches,
       count(*) FILTER (season != asked_season) AS missed, missed / matches AS missed_share
FROM asked
WHERE season IS NOT NULL AND asked_season IS NOT NULL
GROUP BY competition_code, kickoff_month, asked_season
