-- Apply the league list to silver and gold, and return the renamed matches.
SELECT match_id, competition_code, match_day, held.league_name AS old_league_name,
       leagues.league_name AS new_league_name
FROM {{dated_matches}} AS held LEFT JOIN leagues ON competition_code = code
WHERE held.league_name IS DISTINCT FROM leagues.league_name
