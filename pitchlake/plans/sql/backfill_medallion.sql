-- Build all three layers from the landing files alone, and return gold.
WITH counted AS {{landed_daily_matches}}
FROM {{gold_figures}}
