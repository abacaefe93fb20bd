-- The league days whose stored gold figures disagree with the matches in silver.
SELECT coalesce(gold.match_day, silver.match_day) AS match_day,
       coalesce(gold.league_name, silver.league_name) AS league_name,
       coalesce(gold.total_matches, 0) AS gold_matches, coalesce(gold.total_goals, 0) AS gold_goals,
       coalesce(silver.total_matches, 0) AS silver_matches,
       coalesce(silver.total_goals, 0) AS silver_goals
FROM (SELECT DISTINCT * FROM gold_daily_stats) AS gold
FULL JOIN {{gold_sql_daily_stats}} AS silver
       ON gold.match_day = silver.match_day
      AND gold.league_name IS NOT DISTINCT FROM silver.league_name
WHERE gold_matches != silver_matches OR gold_goals != silver_goals
