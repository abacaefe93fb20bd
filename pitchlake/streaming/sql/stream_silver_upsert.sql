-- The stored silver after the whole change feed has streamed into it.
WITH incoming AS (
    SELECT *, updated_at AS ingestion_ts
    FROM {{last_valid_updates}} AS sent
    ANTI JOIN silver_matches AS held
           ON held.match_id = sent.match_id AND held.ingestion_ts >= sent.updated_at)
FROM {{merged_silver}}
