-- The most matches that each league runs at once on each day.
WITH played AS (
    SELECT match_id, league_name, match_day, match_timestamp_utc AS kickoff
    FROM {{dated_matches}}
    WHERE coalesce(status, '') NOT IN ('POSTPONED', 'CANCELLED', 'AWARDED')),
loads AS (
    SELECT own.*, count(*) AS running
    FROM played AS own
    JOIN played AS other
      ON other.league_name IS NOT DISTINCT FROM own.league_name
     AND other.kickoff <= own.kickoff AND own.kickoff < other.kickoff + INTERVAL 120 MINUTE
    GROUP BY ALL)
SELECT league_name, match_day, count(*) AS matches, max(running) AS peak,
       first(kickoff ORDER BY running DESC, kickoff) AS peak_at
FROM loads
GROUP BY ALL
