-- Each team's next match as it was known at ``moment``.
WITH known AS (
    SELECT * FROM {{typed_updates}}
    WHERE received_at <= TIMESTAMP '2019-02-16 12:00:00'
    QUALIFY recency = max(recency) OVER (PARTITION BY match_id)),
sides AS (
    SELECT *, unnest(list_distinct([home_team, away_team])) AS team
    FROM known
    WHERE status IN ('SCHEDULED', 'TIMED')
      AND match_timestamp_utc > TIMESTAMP '2019-02-16 12:00:00')
SELECT team, match_id, if(team = home_team, away_team, home_team) AS opponent,
       team IS NOT DISTINCT FROM home_team AS is_home, match_timestamp_br AS kickoff_local,
       competition_code, count(*) OVER (PARTITION BY team) AS upcoming
FROM sides
QUALIFY row_number() OVER (PARTITION BY team ORDER BY match_timestamp_utc, match_id) = 1
