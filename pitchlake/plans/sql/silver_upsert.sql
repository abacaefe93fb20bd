-- Merge the change feed into the stored silver, and return all of silver.
WITH incoming AS (SELECT *, received_at AS ingestion_ts FROM {{last_valid_updates}})
FROM {{merged_silver}}
