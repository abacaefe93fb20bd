-- The gold figures of all of silver, computed in SQL over the view ``silver``.
WITH counted AS {{dated_matches}}
FROM {{gold_figures}}
