-- The gold figures, kept live from the change feed.
WITH counted AS {{last_valid_updates}}
SELECT gold.*, count(*) FILTER (status IN ('IN_PLAY', 'PAUSED')) AS live_matches
FROM {{gold_figures}} AS gold
JOIN counted
  ON counted.match_day = gold.match_day
 AND counted.league_name IS NOT DISTINCT FROM gold.league_name
GROUP BY ALL
