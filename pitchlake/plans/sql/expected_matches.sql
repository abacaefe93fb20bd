-- The bronze entry that silver should hold for each match.
SELECT * FROM {{bronze_entries}}
WHERE match_id IS NOT NULL AND match_day = stamp::DATE
QUALIFY recency = max(recency) OVER (PARTITION BY match_id)
