-- Publish a JSON page per day and league at ``target``, and read the pages back.
SELECT match_day, league_name, total_matches AS match_count,
       string_agg(
           concat_ws(' ', match_time, coalesce(home_team, '?'), coalesce(score_home, 0), 'X',
                     coalesce(score_away, 0), coalesce(away_team, '?')),
           chr(10) ORDER BY match_timestamp_utc, match_id) AS cards,
       total_goals, printf('%.2f', avg_goals_match) AS avg_goals_text
FROM {{dated_matches}} JOIN {{gold_sql_daily_stats}} USING (league_name, match_day)
GROUP BY ALL
