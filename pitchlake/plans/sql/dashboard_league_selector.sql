-- The options of the league selector, for every day.
SELECT match_day, league_name,
       (row_number() OVER (PARTITION BY match_day ORDER BY league_name NULLS LAST))::INTEGER
           AS option_number,
       league_name IS NOT NULL AS selectable, count(*) AS matches
FROM {{dated_matches}}
GROUP BY match_day, league_name
