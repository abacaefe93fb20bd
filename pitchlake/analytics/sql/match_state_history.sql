-- Every state that each match has been in, and for how long.
WITH numbered AS (
    SELECT match_id, recency, updated_at, match_timestamp_utc AS kickoff_utc, status, score_home,
           score_away,
           row_number() OVER (PARTITION BY match_id ORDER BY recency) - row_number() OVER (
               PARTITION BY match_id, match_timestamp_utc, status, score_home, score_away
               ORDER BY recency) AS run
    FROM {{typed_updates}})
SELECT match_id, (row_number() OVER runs)::INTEGER AS version, kickoff_utc, status, score_home,
       score_away, min(updated_at) AS valid_from, lead(min(updated_at)) OVER runs AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS updates
FROM numbered
GROUP BY match_id, kickoff_utc, status, score_home, score_away, run
WINDOW runs AS (PARTITION BY match_id ORDER BY min(recency))
