-- One day's match cards and goal figures, read from stored silver and gold.
SELECT league_name, match_id, match_time,
       if(logo_home != '', logo_home, home_team) AS home_display,
       if(logo_away != '', logo_away, away_team) AS away_display,
       coalesce(score_home, 0) AS score_home, coalesce(score_away, 0) AS score_away,
       total_goals, printf('%.2f', avg_goals_match) AS avg_goals_text
FROM {{dated_matches}} JOIN {{gold_sql_daily_stats}} USING (league_name, match_day)
WHERE match_day = DATE '2019-02-09'
