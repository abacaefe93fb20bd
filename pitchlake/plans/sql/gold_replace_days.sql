-- Recompute the gold days that bronze covers, and return all of gold.
WITH counted AS (
    SELECT * FROM {{bronze_entries}} LEFT JOIN leagues ON competition_code = code
    WHERE match_id IS NOT NULL AND match_day = stamp::DATE
    QUALIFY recency = max(recency) OVER (PARTITION BY match_day, match_id))
FROM {{gold_figures}}
UNION ALL
FROM {{gold_sql_daily_stats}}
ANTI JOIN (SELECT {{file_stamp}}::DATE AS match_day FROM bronze_history) USING (match_day)
