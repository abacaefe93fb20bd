-- The current state of every match in the change feed.
SELECT match_id, update_id, updated_at, competition_code, league_name, utc_date, status,
       home_team, away_team, score_home, score_away, count(*) OVER same_match AS versions
FROM {{typed_updates}} LEFT JOIN leagues ON competition_code = code
WINDOW same_match AS (PARTITION BY match_id)
QUALIFY recency = max(recency) OVER same_match
