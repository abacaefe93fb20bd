-- Run one day on top of the stored silver, and return all of silver.
WITH incoming AS (
    SELECT *, TIMESTAMP '2019-02-17 02:00:00' AS ingestion_ts
    FROM {{landed_daily_matches}}
    WHERE match_day = DATE '2019-02-16')
FROM {{merged_silver}}
