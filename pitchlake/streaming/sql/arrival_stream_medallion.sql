-- Ingest the landing files as they arrive; return gold and silver's row count beside it.
WITH counted AS {{landed_daily_matches}},
in_silver AS (FROM counted QUALIFY match_day = max(match_day) OVER (PARTITION BY match_id))
SELECT gold.*, count(match_id) AS silver_rows
FROM {{gold_figures}} AS gold
LEFT JOIN in_silver
       ON in_silver.match_day = gold.match_day
      AND in_silver.league_name IS NOT DISTINCT FROM gold.league_name
GROUP BY ALL
