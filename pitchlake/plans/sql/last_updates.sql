SELECT * FROM {{typed_updates}}
QUALIFY recency = max(recency) OVER (PARTITION BY match_id)
