-- How many results come out too late for the extraction's schedule.
WITH results AS (
    SELECT competition_code, updated_at, match_day + TIME '23:00' AS last_run,
           ((updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')::DATE > match_day
               AS on_later_day
    FROM {{typed_updates}}
    WHERE try_cast(match_id AS INTEGER) IS NOT NULL AND match_day IS NOT NULL
      AND status = 'FINISHED' AND score_home + score_away IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY match_id))
SELECT competition_code, count(*) AS results, count(*) FILTER (updated_at <= last_run) AS in_time,
       count(*) FILTER (updated_at > last_run AND NOT on_later_day) AS before_midnight,
       count(*) FILTER (on_later_day) AS after_midnight
FROM results
GROUP BY competition_code
