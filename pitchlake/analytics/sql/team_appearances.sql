-- Each named side of every stored match.
WITH matches AS {{dated_matches}}
SELECT *, home_team AS team, away_team AS opponent, true AS is_home, score_home AS scored,
       score_away AS conceded, nullif(logo_home, '') AS logo
FROM matches WHERE home_team IS NOT NULL
UNION ALL
SELECT *, away_team, home_team, false, score_away, score_home, nullif(logo_away, '')
FROM matches WHERE away_team IS NOT NULL
