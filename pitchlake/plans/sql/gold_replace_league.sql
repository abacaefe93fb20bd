-- Restate one league from the change feed, and return all of gold.
WITH restated AS (
    SELECT league_name AS name, DATE '2018-11-01' AS first_day FROM leagues WHERE code = 'CL'),
counted AS (
    FROM {{last_valid_updates}} SEMI JOIN restated ON league_name = name AND match_day >= first_day)
FROM {{gold_figures}}
UNION ALL
FROM {{gold_sql_daily_stats}} ANTI JOIN restated ON league_name = name AND match_day >= first_day
