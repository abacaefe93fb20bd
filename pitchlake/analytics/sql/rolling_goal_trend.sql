-- Each league day beside the league's last four weeks.
SELECT league_name, match_day, total_matches, total_goals,
       (sum(total_matches) OVER four_weeks)::BIGINT AS window_matches,
       (sum(total_goals) OVER four_weeks)::BIGINT AS window_goals,
       ((200 * window_goals + window_matches) // (2 * window_matches)) / 100 AS window_avg_goals,
       lag(match_day) OVER (PARTITION BY league_name ORDER BY match_day) AS previous_day
FROM {{gold_sql_daily_stats}}
WINDOW four_weeks AS (
    PARTITION BY league_name ORDER BY match_day
    RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
