-- The match table as it stood at a past moment, reconstructed from bronze.
WITH incoming AS (
    SELECT * FROM {{bronze_entries}} LEFT JOIN leagues ON competition_code = code
    WHERE match_id IS NOT NULL AND match_day = stamp::DATE AND ingestion_ts <= '2019-02-01'
    QUALIFY recency = max(recency) OVER (PARTITION BY match_id))
FROM {{incoming_rows}}
